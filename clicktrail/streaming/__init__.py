"""Structured Streaming jobs over landing delivered hit files."""
