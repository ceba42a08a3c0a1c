"""Readers and writers: Parquet tables, delimited lines, text files, JDBC."""
