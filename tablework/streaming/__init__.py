"""Structured Streaming jobs over the post stream."""
