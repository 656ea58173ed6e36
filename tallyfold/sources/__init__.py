"""Readers and writers: Parquet, CSV, JSON, saved web pages, JDBC and the catalog."""
