"""Parquet storage with crash-safe, atomic commits on any Hadoop-compatible file system."""
