"""Structured Streaming queries over a watched folder of landed feed files."""
