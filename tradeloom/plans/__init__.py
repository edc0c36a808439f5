"""Batch jobs that combine sources, operators and sinks. Every job is idempotent."""
