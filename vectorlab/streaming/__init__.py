"""Structured Streaming jobs over arriving point lines, round vectors and host records."""
