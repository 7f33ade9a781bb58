"""Structured Streaming jobs over the frame log."""
