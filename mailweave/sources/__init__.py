"""Readers for the input tables, from Parquet folders or relational databases."""
