"""Data sources: Parquet tables, the CSV landing directory and the event topic."""
