"""Structured Streaming jobs over the arriving raw feeds."""
