"""Structured Streaming jobs over arriving log, text and listening files."""
