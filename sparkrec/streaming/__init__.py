"""Structured Streaming jobs: rating upsert, arm statistics, click scoring."""
