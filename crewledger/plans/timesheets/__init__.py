"""Timesheet validation, imports, corrections and monthly totals."""
