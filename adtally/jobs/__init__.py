"""Batch jobs that publish reports or maintain stored tables, and can be rerun safely."""
