"""Structured Streaming ingestion of the report feeds."""
