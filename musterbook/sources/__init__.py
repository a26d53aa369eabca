"""Readers and writers: CSV, Parquet, catalog tables, JDBC databases and generated data."""
