"""Structured Streaming jobs over submission and post event streams."""
