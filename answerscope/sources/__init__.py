"""Readers and writers: Parquet tables, XML dump lines, listing pages, URL lists and JDBC."""
