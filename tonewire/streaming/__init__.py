"""Structured Streaming jobs for feed logging, live table updates and failure recovery."""
