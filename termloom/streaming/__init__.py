"""Structured Streaming jobs that incrementally update indexes, stores and reports."""
