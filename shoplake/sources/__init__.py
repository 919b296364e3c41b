"""Readers and writers: landing tables, CSV files, JDBC, the Parquet lake, streams."""
