"""Behaviour topic ingestion and live counters on Structured Streaming."""
