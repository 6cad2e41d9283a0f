"""Structured Streaming jobs that update zones as new files arrive."""
