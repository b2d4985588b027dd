"""Structured Streaming jobs over landed feed entries."""
