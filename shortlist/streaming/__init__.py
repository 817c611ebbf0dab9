"""Structured Streaming jobs that incrementally update the batch jobs' output tables."""
