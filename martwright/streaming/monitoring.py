"""Streaming data quality metrics and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod

from martwright.storage.table import StoredTable
from martwright.streaming.live_table import LiveTable, deduplicate_stream
from martwright.warehouse.summaries import DELIVERED, ESTIMATED_DELIVERY, PURCHASED


def order_quality(orders_df: DataFrame, path: str) -> LiveTable:
    """Build a live table counting rows, duplicate IDs and null delivery dates per purchase day."""
    df = orders_df.selectExpr(
        f"date({PURCHASED}) AS purchase_day",
        "order_id",
        f"{DELIVERED} IS NULL AS undelivered",
    )
    # A second branch emits each ID once per day, so duplicates = total rows - distinct IDs.
    distinct_ids_df = deduplicate_stream(df.select("purchase_day", "order_id"))
    counts_df = (
        df.withColumn("is_row", lit(True))
        .unionByName(
            distinct_ids_df.withColumn("is_row", lit(False)), allowMissingColumns=True
        )
        .groupBy("purchase_day")
        .agg(
            expr("count_if(is_row) AS rows_count"),
            expr("count_if(is_row) - count_if(NOT is_row) AS duplicated_order_ids"),
            expr("count_if(undelivered) AS missing_delivery_dates"),
        )
    )
    return LiveTable(counts_df, "complete", StoredTable.replace, path)


def late_review_alerts(
    orders_df: DataFrame,
    reviews_df: DataFrame,
    path: str,
    max_score: int = 2,
    num_salts: int = 8,
) -> LiveTable:
    """Build a live table with one alert per low-score review of a late delivery.

    Either side can arrive first. Both are filtered and deduplicated before the join. Each order's
    reviews are salted across `num_salts` state keys, which must stay fixed for the table's lifetime.
    """
    late_orders_df = orders_df.filter(
        f"order_id IS NOT NULL AND {DELIVERED} > {ESTIMATED_DELIVERY}"
    ).select("order_id")
    late_orders_df = deduplicate_stream(late_orders_df).withColumn(
        "salt", explode(lit(list(range(num_salts))))
    )
    low_score_df = reviews_df.filter(
        col("order_id").isNotNull() & (col("review_score") <= max_score)
    )
    low_score_df = deduplicate_stream(
        low_score_df.select("order_id", "review_id", "review_score")
    )
    low_score_df = low_score_df.withColumn(
        "salt", pmod(F.hash("review_id"), lit(num_salts))
    )
    alerts_df = low_score_df.join(late_orders_df, ["order_id", "salt"]).drop("salt")
    return LiveTable(alerts_df, "append", StoredTable.append, path)
