"""Spark jobs that transform raw order exports into bronze, silver and gold tables."""

__version__ = "0.1.0"
