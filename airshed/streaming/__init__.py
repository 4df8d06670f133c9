"""Structured Streaming jobs of the live path: incremental ingest and streaming upsert."""
