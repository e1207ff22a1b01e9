"""Readers and writers: Parquet tables, CSV interchange, the raw feed and the order generator."""
