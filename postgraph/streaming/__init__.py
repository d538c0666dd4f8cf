"""Structured Streaming jobs over the broker message log."""
