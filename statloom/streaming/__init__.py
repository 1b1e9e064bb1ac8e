"""Structured Streaming jobs that update study results incrementally as new rows arrive."""
