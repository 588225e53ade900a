"""Structured Streaming versions of the collection, history, search and watch jobs."""
