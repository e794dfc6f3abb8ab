"""Structured Streaming jobs: play-line ingest, running totals, token and line counts."""
