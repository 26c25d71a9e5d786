"""Structured Streaming jobs: resumable ingest, incremental totals, keyed state."""
