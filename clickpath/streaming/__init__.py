"""Structured Streaming versions of the jobs: sources, keyed state and maintained tables."""
