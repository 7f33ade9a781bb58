"""Reusable DataFrame-to-DataFrame operators (parsing, resolution, runs, as-of)."""
