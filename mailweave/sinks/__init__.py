"""Append-only sinks for plain Parquet and text files. Files are never overwritten or deleted."""
