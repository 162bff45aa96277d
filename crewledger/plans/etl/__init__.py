"""ETL pipelines that span both staging tables."""
