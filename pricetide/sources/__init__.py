"""Typed scans, page ingestion, extraction of offers and prices, and sinks."""
