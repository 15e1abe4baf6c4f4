"""Readers and writers: Parquet extracts, CSV extracts, indicator files."""
