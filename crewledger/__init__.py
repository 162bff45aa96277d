"""Spark ETL that loads calendars, meeting reports, rosters and timesheets into a star schema."""

__version__ = "0.2.0"
