"""Structured Streaming jobs: staged records and landed payloads processed as they arrive."""
