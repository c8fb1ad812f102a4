"""Structured Streaming jobs: readings and encounters arriving continuously."""
