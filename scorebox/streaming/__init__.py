"""Structured Streaming jobs that incrementally update stored tables as feed messages and match files arrive."""
