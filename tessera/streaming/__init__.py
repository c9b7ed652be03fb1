"""Structured Streaming versions of the ingest and sequence jobs."""
