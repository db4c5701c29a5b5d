"""Structured Streaming jobs that incrementally update tables as files, lines and facts arrive."""
