"""Structured Streaming jobs that consume the feed."""
