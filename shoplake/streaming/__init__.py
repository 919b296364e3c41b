"""Structured Streaming jobs over the click topic."""
