"""Structured Streaming jobs that are insensitive to arrival order, batching and restarts."""
