"""Readers and writers: Parquet tables, landed JSON lines, CSV, JDBC and HTTP."""
