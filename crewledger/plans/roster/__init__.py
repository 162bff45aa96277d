"""Employees and mentors: imports, updates and SCD Type 2 history."""
