"""Approximate aggregates from fixed-size sketches, with no shuffle by order, customer or product."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from martwright.functions.labels import or_unknown
from martwright.functions.times import year_month
from martwright.operators.combine import join_summaries
from martwright.sources.tables import Sources
from martwright.warehouse.sales import order_rows, sales

_DISTINCT_COUNT_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "sellers": "seller_id",
}
# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The error of a frequent-items sketch with m counters is at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5
# Per-partition sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def monthly_reach(sources: Sources) -> DataFrame:
    """Compute monthly item counts and HyperLogLog sketches of orders, customers and sellers.

    Sellers are aggregated separately to avoid a customer-by-seller join fan-out on duplicate ids.
    """

    def group_by_month(column: str) -> GroupedData:
        return (
            sales(sources, "purchase_month", column)
            .filter("purchase_month IS NOT NULL")
            .selectExpr(
                "*", "purchase_month div 12 AS year", "purchase_month % 12 + 1 AS month"
            )
            .groupBy("year", "month")
        )

    orders_hll, customers_hll, sellers_hll = (
        hll_sketch_agg(column, _HLL_BITS).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    purchases = group_by_month("customer_id").agg(
        F.sum("units").alias("items_count"), orders_hll, customers_hll
    )
    return join_summaries(
        purchases, group_by_month("seller_id").agg(sellers_hll), by=["year", "month"]
    )


def reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up `monthly_reach` into approximate distinct counts per month, per year and overall."""
    periods = array(
        year_month("year", "month"), format_string("%04d", "year"), lit("all")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("items_count").alias("items_count"), *estimates)
    )


def delivery_percentiles(sources: Sources, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per customer state, computed over order rows."""
    accuracy = math.ceil(1 / rank_error)
    percentiles = percentile_approx("delivery_delay_days", [0.5, 0.9, 0.99], accuracy)
    return (
        order_rows(sources, {"customer_state"})
        .filter("delivery_delay_days IS NOT NULL")
        .groupBy(or_unknown("customer_state").alias("customer_state"))
        .agg(count("*").alias("deliveries"), percentiles.alias("days"))
        .selectExpr(
            "customer_state",
            "deliveries",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def frequent_products(items: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every product with at least `min_share` of total units.

    No product below half that share is returned. The estimation error is at most
    `min_share / 4` of total units.
    """
    max_error = min_share / 4
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        items.filter("product_id IS NOT NULL")
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
            count("*").alias("units"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("units").alias("total_units"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (product_id, units_estimate)",
        "total_units",
    ).filter(col("units_estimate") >= (min_share - max_error) * col("total_units"))
