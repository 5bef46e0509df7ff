"""Readers and writers: Parquet tables of the graph exports and plain text files."""
