"""Load raw events from calendar exports into the absence staging table."""
