"""Sinks for the table store, per-meeting CSV files, incremental summaries and JDBC."""
