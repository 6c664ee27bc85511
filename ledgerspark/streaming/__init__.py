"""Structured Streaming ingestion of pushed messages."""
