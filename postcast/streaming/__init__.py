"""Structured Streaming jobs: incremental profiles, windows, scores and ingest."""
