"""Delivery performance and customer satisfaction reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, when

from martwright.functions.labels import or_unknown
from martwright.functions.measures import (
    mean_per_unit,
    orders_count,
    percent_of_sales,
    round_measure,
)
from martwright.reports.marts import Mart

# Delivery status labels displayed on the dashboards.
LATE = "En retard"
ON_TIME = "À temps / en avance"

# Groups with fewer orders are too noisy to rank.
MIN_ORDERS = 20


def delivery_kpis(mart: Mart, state: str | None = None) -> DataFrame:
    """Compute review score, delivery time, late rate and order count, excluding null late flags."""
    sales_df = mart.sales(
        "review_score_avg", "delivery_delay_days", "is_late_delivery", state=state
    )
    return sales_df.filter("is_late_delivery IS NOT NULL").agg(
        _avg_review_score().alias("avg_review_score"),
        round_measure(mean_per_unit("delivery_delay_days")).alias("avg_delivery_days"),
        round_measure(percent_of_sales("is_late_delivery")).alias("late_rate"),
        orders_count().alias("orders_count"),
    )


def late_vs_review(mart: Mart, state: str | None = None) -> DataFrame:
    """Compare order count and average review score between late and on-time deliveries."""
    delivery_status = when(col("is_late_delivery") == 1, LATE).otherwise(ON_TIME)
    return (
        mart.sales("review_score_avg", "is_late_delivery", state=state)
        .filter("is_late_delivery IS NOT NULL")
        .groupBy(delivery_status.alias("delivery_status"))
        .agg(
            orders_count().alias("orders_count"),
            _avg_review_score().alias("avg_review_score"),
        )
    )


def delivery_time_by_state(mart: Mart, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return average delivery days per customer state with at least `min_orders`, slowest first."""
    avg_days = round_measure(mean_per_unit("delivery_delay_days")).alias(
        "avg_delivery_days"
    )
    states_df = _aggregate_by_label(
        mart, "customer_state", "delivery_delay_days", avg_days, min_orders
    )
    return states_df.orderBy(desc("avg_delivery_days"), "customer_state")


def late_rate_by_state(mart: Mart, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return percent of late sales per customer state with at least `min_orders`, highest first."""
    late_rate = round_measure(percent_of_sales("is_late_delivery")).alias("late_rate")
    states_df = _aggregate_by_label(
        mart, "customer_state", "is_late_delivery", late_rate, min_orders
    )
    return states_df.orderBy(desc("late_rate"), "customer_state")


def lowest_rated_categories(
    mart: Mart, state: str | None = None, min_orders: int = MIN_ORDERS, k: int = 15
) -> DataFrame:
    """Return the `k` lowest-rated categories with at least `min_orders` reviewed orders."""
    avg_score = _avg_review_score().alias("avg_review_score")
    categories_df = _aggregate_by_label(
        mart, "category", "review_score_avg", avg_score, min_orders, state
    )
    return categories_df.orderBy("avg_review_score", "category").limit(k)


def review_score_distribution(
    mart: Mart, state: str | None = None, width: float = 0.5
) -> DataFrame:
    """Count items sold per order review score bin. Each bin starts at a multiple of `width`."""
    bin_start = floor(col("review_score_avg") / width) * float(width)
    return (
        mart.sales("review_score_avg", state=state)
        .filter("review_score_avg IS NOT NULL")
        .groupBy(bin_start.alias("bin_start"))
        .agg(F.sum("units").alias("items_count"))
        .orderBy("bin_start")
    )


def _avg_review_score() -> Column:
    return round_measure(mean_per_unit("review_score_avg"))


def _aggregate_by_label(
    mart: Mart,
    label: str,
    column: str,
    measure: Column,
    min_orders: int,
    state: str | None = None,
) -> DataFrame:
    """Aggregate `measure` by label where `column` is non-null; drop groups below `min_orders`."""
    return (
        mart.sales(label, column, state=state)
        .filter(col(column).isNotNull())
        .groupBy(or_unknown(label).alias(label))
        .agg(orders_count().alias("orders_count"), measure)
        .filter(col("orders_count") >= min_orders)
    )
