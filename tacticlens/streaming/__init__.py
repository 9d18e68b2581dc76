"""Structured Streaming jobs over arriving alert files."""
