"""Structured Streaming ingest of transmission lines."""
