"""Structured Streaming jobs: exactly-once landing and a current-state table."""
