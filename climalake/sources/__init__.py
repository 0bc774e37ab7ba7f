"""Readers and writers: raw files, fixed-width metadata, boundaries, the lake and tables."""
