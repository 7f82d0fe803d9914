"""Structured Streaming jobs over arriving meter-reading files."""
