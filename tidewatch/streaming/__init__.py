"""Structured Streaming forms of the ingestion, position, loitering,
correlation and event-load jobs."""
