"""Readers for the input tables and for raw calendar, meeting, roster and timesheet files."""
