"""Structured Streaming jobs over result files as they land."""
