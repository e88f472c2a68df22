"""Martwright: a marketplace analytics warehouse on Apache Spark."""
