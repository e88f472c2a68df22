"""Distributed DataFrame operators for large and skewed input."""
