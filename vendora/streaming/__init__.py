"""Structured Streaming versions of the sales ingest and the running sales reports."""
