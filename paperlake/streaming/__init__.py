"""Structured Streaming jobs: incremental landing of harvested pages and a harvest monitor."""
