"""Structured Streaming forms of the snapshot ingest and of the current-usage table."""
