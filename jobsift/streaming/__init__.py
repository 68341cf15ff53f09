"""Structured Streaming versions of the jobs that follow captures and finish notices."""
