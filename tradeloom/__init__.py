"""Tradeloom: import and export statistics on Apache Spark."""

__version__ = "0.1.0"
