"""Readers and writers: CSV exports, Parquet layers and relational databases."""
