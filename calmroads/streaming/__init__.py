"""Structured Streaming jobs that process incoming extracts, diffs and map clicks."""
