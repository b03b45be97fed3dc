"""Structured Streaming jobs over arriving request rows and recurring runs."""
