"""Load raw meeting report files into the attendance staging table."""
