"""Parquet output on the shared file system: scratch tables and atomically committed tables."""
