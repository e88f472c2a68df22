"""Streaming jobs that process all available data and return their output table.

When rerun with the same `output`, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_folder
from martwright.streaming import funnel, monitoring, sales
from martwright.streaming.live_table import read_source_stream


def stream_monthly_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update monthly sales per customer state from the order item stream."""
    items = read_source_stream(spark, folder, "order_items")
    live_table = sales.monthly_sales(
        items, Sources.from_parquet(spark, folder), _resolve_output_path(spark, output)
    )
    return live_table.catch_up().select(
        "year_month", "customer_state", "items_count", col("revenue").cast("double")
    )


def stream_payment_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update each order's payment summary from the payment stream."""
    payments = read_source_stream(spark, folder, "payments")
    return sales.payment_summary(
        payments, _resolve_output_path(spark, output)
    ).catch_up()


def stream_lead_conversion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the funnel by month and origin from separate lead and deal streams."""
    leads = read_source_stream(spark, folder, "mql")
    deals = read_source_stream(spark, folder, "closed_deals")
    return funnel.lead_conversion(
        leads, deals, _resolve_output_path(spark, output)
    ).catch_up()


def stream_order_quality(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count rows, duplicate IDs and missing delivery dates per purchase day in the order stream."""
    orders = read_source_stream(spark, folder, "orders")
    return monitoring.order_quality(
        orders, _resolve_output_path(spark, output)
    ).catch_up()


def stream_late_review_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a late delivery receives a low review score."""
    orders = read_source_stream(spark, folder, "orders")
    reviews = read_source_stream(spark, folder, "reviews")
    return monitoring.late_review_alerts(
        orders, reviews, _resolve_output_path(spark, output)
    ).catch_up()


def _resolve_output_path(spark: SparkSession, output: str | None) -> str:
    return output or scratch_folder(spark, "stream")
