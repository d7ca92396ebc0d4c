"""Readers and writers: typed Parquet, CSV lines and JSON-lines review records."""
