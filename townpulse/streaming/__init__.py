"""Structured Streaming jobs over delivered survey files."""
