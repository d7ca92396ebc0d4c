"""Incremental ingest of arriving raw files with Structured Streaming."""
