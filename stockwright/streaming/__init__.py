"""Structured Streaming jobs that update lake tables as data arrives."""
