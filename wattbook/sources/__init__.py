"""Readers and writers: Parquet tables, tab-separated files, meter XML and JDBC."""
