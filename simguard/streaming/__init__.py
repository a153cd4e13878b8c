"""Structured Streaming jobs over arriving call-record and verdict files."""
