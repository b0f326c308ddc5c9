"""Structured Streaming jobs with exactly-once, replay-safe folder output."""
