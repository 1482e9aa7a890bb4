"""Structured Streaming jobs over arriving sample files."""
