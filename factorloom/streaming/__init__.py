"""Structured Streaming jobs that process ratings and requests and resume after a restart."""
