"""Readers and writers: warehouse Parquet tables, CSV staging, JDBC sources,
the weather HTTP service and the daily readings store."""
