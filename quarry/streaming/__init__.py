"""Incremental jobs: Structured Streaming ingestion with checkpoints, and key merges."""
