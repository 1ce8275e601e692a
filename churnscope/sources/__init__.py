"""Readers and writers: Parquet tables, CSV exports and raw lines, workbooks, JSON."""
