"""Data-quality audits and repairs for rows that the loads drop."""
