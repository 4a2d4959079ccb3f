"""Structured Streaming jobs over arriving staged rows and landed export lines."""
