"""Structured Streaming jobs that update tables and reports as files arrive."""
