"""Structured Streaming versions of the loading, staging and scoring jobs."""
