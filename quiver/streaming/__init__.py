"""Structured Streaming versions of the counting and validation jobs."""
