"""Structured Streaming jobs: archive ingestion and a continuously current watch list."""
