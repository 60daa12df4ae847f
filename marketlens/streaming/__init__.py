"""Structured Streaming jobs: file ingest, status upserts and continuously maintained reports."""
