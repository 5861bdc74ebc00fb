"""Incremental (Structured Streaming) ingest jobs."""
