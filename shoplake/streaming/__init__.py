"""Structured Streaming jobs over the marketplace feed and check results."""
