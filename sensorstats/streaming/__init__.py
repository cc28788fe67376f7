"""Structured Streaming jobs that keep results current as readings and lines arrive."""
