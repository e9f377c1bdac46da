"""Structured Streaming: exactly-once ingest and windowed live statistics."""
