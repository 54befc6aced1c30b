"""Structured Streaming jobs: lanes, delivery, intake and incremental reports."""
