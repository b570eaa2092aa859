"""Operational extract ingestion and table storage."""
