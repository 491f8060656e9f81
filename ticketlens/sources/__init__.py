"""Readers and writers: Parquet tables, CSV files, JDBC, cached results and snapshots."""
