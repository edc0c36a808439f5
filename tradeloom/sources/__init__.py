"""Readers and writers for CSV, Parquet, relational databases and versioned tables."""
