"""Streaming jobs that incrementally update links and profiles."""
