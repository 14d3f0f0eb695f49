"""Streaming versions of the counting jobs."""
