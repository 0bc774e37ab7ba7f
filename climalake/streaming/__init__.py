"""Structured Streaming jobs over landing folders of observation files."""
