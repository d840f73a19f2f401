"""Structured Streaming jobs over a folder where the loader drops line files."""
