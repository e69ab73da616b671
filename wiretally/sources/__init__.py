"""Readers and writers: Parquet datasets, catalog tables, the CSV lookup and the XML rules."""
