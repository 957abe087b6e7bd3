"""Structured Streaming jobs over the raw order feed."""
