"""Structured Streaming versions of the staging, cleaning, profiling and scoring jobs."""
