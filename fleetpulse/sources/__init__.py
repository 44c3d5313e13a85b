"""Readers: Parquet tables, the broker log and text files."""
