"""Structured Streaming jobs that incrementally update result tables as new data arrives."""
