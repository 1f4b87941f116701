"""Structured Streaming jobs that apply the batch rules continuously."""
