"""Sales reports by period, category, customer state, seller and payment type.

Revenue is price plus freight across all order statuses, including cancelled, not the amount paid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc

from martwright.functions.labels import or_unknown
from martwright.functions.measures import (
    exact_revenue,
    mean_per_unit,
    orders_count,
    percent_of_sales,
    revenue,
    round_measure,
)
from martwright.functions.times import (
    month_from_date_key,
    year_from_date_key,
    year_month,
)
from martwright.reports.marts import Mart

KPI_COLUMNS = ("item_total_value", "known_seller_id", "payment_value_total")


def slice_sales(
    mart: Mart, year: int | None = None, state: str | None = None
) -> DataFrame:
    """Return item-level sales matching the year and state filters."""
    columns = ("order_item_id", "purchase_date_key", "item_total_value")
    return mart.sales(*columns, year=year, state=state).drop("units")


def monthly_sales(mart: Mart) -> DataFrame:
    """Aggregate orders, revenue, review score, delivery time and late rate by purchase month."""
    sales_df = mart.sales(
        "purchase_date_key",
        "item_total_value",
        "review_score_avg",
        "delivery_delay_days",
        "is_late_delivery",
    )
    sales_with_month = sales_df.withColumns(
        {
            "year": year_from_date_key("purchase_date_key"),
            "month": month_from_date_key("purchase_date_key"),
        }
    )
    return (
        sales_with_month.groupBy("year", "month")
        .agg(
            year_month("year", "month").alias("year_month"),
            orders_count().alias("orders_count"),
            revenue().alias("revenue"),
            round_measure(mean_per_unit("review_score_avg")).alias("avg_review_score"),
            round_measure(mean_per_unit("delivery_delay_days")).alias(
                "avg_delivery_days"
            ),
            round_measure(percent_of_sales("is_late_delivery")).alias(
                "late_delivery_rate_pct"
            ),
        )
        .orderBy("year", "month")
    )


def yearly_sales_by_state(mart: Mart) -> DataFrame:
    """Aggregate items sold and revenue by purchase year and customer state."""
    return (
        mart.sales("purchase_date_key", "customer_state", "item_total_value")
        .groupBy(
            year_from_date_key("purchase_date_key").alias("year"),
            or_unknown("customer_state").alias("customer_state"),
        )
        .agg(F.sum("units").alias("items_count"), revenue().alias("revenue"))
    )


def category_performance(mart: Mart) -> DataFrame:
    """Aggregate orders, revenue, review score and late rate by category, highest revenue first."""
    return (
        mart.sales(
            "category", "item_total_value", "review_score_avg", "is_late_delivery"
        )
        .groupBy(or_unknown("category").alias("category"))
        .agg(
            orders_count().alias("orders_count"),
            revenue().alias("revenue"),
            round_measure(mean_per_unit("review_score_avg")).alias("avg_review_score"),
            round_measure(percent_of_sales("is_late_delivery")).alias(
                "late_delivery_rate_pct"
            ),
        )
        .orderBy(exact_revenue().desc(), "category")
    )


def sales_kpis(
    mart: Mart, year: int | None = None, state: str | None = None
) -> DataFrame:
    """Return revenue, order count, active seller count and average payment as a single row."""
    return mart.sales(*KPI_COLUMNS, year=year, state=state).agg(*kpi_aggregates())


def kpi_aggregates() -> list[Column]:
    """Return the four sales KPI aggregate expressions. The input must include `KPI_COLUMNS`."""
    return [
        revenue().alias("revenue"),
        orders_count().alias("orders_count"),
        count_distinct("known_seller_id").alias("sellers_count"),
        round_measure(mean_per_unit("double(payment_value_total)")).alias(
            "avg_payment"
        ),
    ]


def count_active_sellers(mart: Mart) -> DataFrame:
    """Return the number of known sellers with at least one sale as a single row."""
    seller_refs = mart.sales("seller_ref").select("seller_ref").distinct()
    active_sellers = seller_refs.join(mart.sellers(), "seller_ref")
    return active_sellers.agg(count("*").alias("sellers_count"))


def top_categories(
    mart: Mart, year: int | None = None, state: str | None = None, k: int = 15
) -> DataFrame:
    """Return the top `k` categories by revenue."""
    return (
        mart.sales("category", "item_total_value", year=year, state=state)
        .groupBy(or_unknown("category").alias("category"))
        .agg(orders_count().alias("orders_count"), revenue().alias("revenue"))
        .orderBy(exact_revenue().desc(), "category")
        .limit(k)
    )


def top_sellers(
    mart: Mart, year: int | None = None, state: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top `k` sellers by revenue. Unknown sellers are ranked as a single group."""
    sales_df = mart.sales("seller_ref", "item_total_value", year=year, state=state)
    return (
        sum_value_by_seller(mart, sales_df)
        .groupBy("seller_id")
        .agg(revenue().alias("revenue"))
        .orderBy(exact_revenue().desc(), "seller_id")
        .limit(k)
    )


def sum_value_by_seller(mart: Mart, sales_df: DataFrame, *group_by: str) -> DataFrame:
    """Subtotal `item_total_value` by seller and `group_by`, labelling unmatched sellers 'unknown'.

    Sales are aggregated before the seller join, so high-volume sellers do not cause skew.
    """
    total_value = exact_revenue().alias("item_total_value")
    totals = (
        sales_df.groupBy("seller_ref", *group_by)
        .agg(total_value)
        .join(mart.sellers(), "seller_ref", "left")
    )
    return totals.select(
        *group_by, or_unknown("seller_id").alias("seller_id"), "item_total_value"
    )


def orders_by_state(mart: Mart, year: int | None = None) -> DataFrame:
    """Count orders with sales by customer state, highest count first."""
    return _count_orders_by(
        mart.sales("customer_state", year=year), "customer_state", "customer_state"
    )


def payment_type_mix(
    mart: Mart, year: int | None = None, state: str | None = None
) -> DataFrame:
    """Count orders with sales by payment type, highest count first. Unpaid orders are 'unknown'."""
    sales_df = mart.sales("payment_type_group", year=year, state=state)
    return _count_orders_by(sales_df, "payment_type_group", "payment_type")


def _count_orders_by(sales_df: DataFrame, column: str, alias: str) -> DataFrame:
    counts = sales_df.groupBy(or_unknown(column).alias(alias)).agg(
        orders_count().alias("orders_count")
    )
    return counts.orderBy(desc("orders_count"), alias)
