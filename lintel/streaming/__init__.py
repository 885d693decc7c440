"""Structured Streaming jobs that update tables as pages, records and listings arrive."""
