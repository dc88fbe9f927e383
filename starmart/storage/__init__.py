"""Atomically updated Parquet outputs and shared scratch storage."""
