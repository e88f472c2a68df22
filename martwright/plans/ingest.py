"""Ingestion jobs for the CSV files that arrive between full exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.csv_drops import read_drops
from martwright.sources.schemas import CSV_DROPS
from martwright.sources.tables import Sources, read_parquet_source
from martwright.storage.scratch import scratch_folder
from martwright.warehouse.incremental import IncrementalOrderTable


def ingest_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse incoming order files into typed rows, regardless of exporter format."""
    return read_drops(read_parquet_source(spark, folder, CSV_DROPS), "orders").drop(
        "received_at"
    )


def ingest_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse incoming review files into typed rows, preserving free-text fields."""
    return read_drops(read_parquet_source(spark, folder, CSV_DROPS), "reviews").drop(
        "received_at"
    )


def order_drop_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the exported orders, upsert the incoming order files, and return the result."""
    order_table = IncrementalOrderTable(
        spark, output or scratch_folder(spark, "orders")
    )
    order_table.start_from(Sources.from_parquet(spark, folder)["orders"])
    order_table.merge(read_parquet_source(spark, folder, CSV_DROPS))
    return order_table.orders()
