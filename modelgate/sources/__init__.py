"""Readers and writers: Parquet tables, CSV files, array archives and named streams."""
