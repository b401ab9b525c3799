"""Continuous ingest of statement exports with Structured Streaming."""
