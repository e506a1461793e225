"""Output sinks: Parquet tables and text or CSV exports."""
