"""Structured Streaming jobs over the insert feed and export files."""
