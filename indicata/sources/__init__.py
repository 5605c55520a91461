"""Readers and writers: parquet tables, CSV, workbooks and saved rate responses."""
