"""Data quality checks, schema contracts and source monitoring."""
