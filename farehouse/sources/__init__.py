"""Readers for a data directory. Each input may be stored as source files or as a Parquet table."""
