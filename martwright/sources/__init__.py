"""Schemas and Parquet and CSV readers for the raw marketplace exports."""
