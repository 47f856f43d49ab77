"""Incremental ingest of delivered bar files with Structured Streaming."""
