"""Data quality checks for the sources and warehouse. They report issues but never fail a load."""
