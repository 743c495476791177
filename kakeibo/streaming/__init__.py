"""Incremental jobs on Structured Streaming with restart-safe, append-only state."""
