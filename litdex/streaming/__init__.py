"""Structured Streaming jobs that update stored tables exactly once and accept arbitrarily late data."""
