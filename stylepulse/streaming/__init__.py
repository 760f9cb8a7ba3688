"""Structured Streaming jobs: incremental ingest and running daily totals."""
