"""Structured Streaming jobs that incrementally update stored tables, however late data arrives."""
