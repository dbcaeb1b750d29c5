"""Structured Streaming jobs that update tables as new data arrives."""
