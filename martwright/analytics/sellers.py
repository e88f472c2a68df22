"""Seller performance and marketing attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    make_dt_interval,
    stack,
    unix_date,
)

from martwright.functions.labels import label_or_unknown, or_unknown
from martwright.functions.measures import (
    exact_revenue,
    leads_count,
    mean_amount,
    mean_per_unit,
    orders_count,
    percent_of_sales,
    revenue,
)
from martwright.functions.times import days_between
from martwright.operators.combine import join_summaries
from martwright.operators.dedup import keep_first
from martwright.operators.ranking import add_running_total
from martwright.operators.skew import HotKeys, lookup_join
from martwright.operators.timeline import add_upcoming_events
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.warehouse.leads import lead_totals
from martwright.warehouse.sales import item_rows, sales
from martwright.warehouse.summaries import PURCHASED, SHIPPED


def service_metrics() -> list[Column]:
    """Return aggregates for a seller's order count, average review score and late delivery rate."""
    return [
        orders_count().alias("orders_count"),
        mean_per_unit("review_score_avg").alias("avg_review_score"),
        percent_of_sales("is_late_delivery").alias("late_rate_pct"),
    ]


def scorecard(sources: Sources) -> DataFrame:
    """Compute each seller's revenue, rank, review score, late rate and missed-deadline rate.

    A shipping deadline is missed when the carrier receives the order after `shipping_limit_date`.
    Sellers with equal revenue share a rank.
    """
    seller_metrics = (
        sales(
            sources,
            "seller_id",
            "item_total_value",
            "review_score_avg",
            "is_late_delivery",
        )
        .filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(*service_metrics(), exact_revenue().alias("value"))
    )
    overdue_from = expr("shipping_limit_date + INTERVAL 1 MICROSECOND")
    deadlines = sources["order_items"].select(
        "order_id", "seller_id", overdue_from.alias("at")
    )
    missed_rates = (
        _join_order_times(sources, deadlines, SHIPPED)
        .groupBy("seller_id")
        .agg(expr("100 * sum(to_come) / sum(events) AS missed_limit_pct"))
    )
    scorecards = materialize(seller_metrics.join(missed_rates, "seller_id", "left"))
    running_counts = add_running_total(
        scorecards.groupBy("value").count(), "count", [desc("value")]
    )
    ranks = running_counts.selectExpr("value", "running - count + 1 AS revenue_rank")
    ranked = lookup_join(scorecards, ranks, "value", HotKeys(scorecards, "value"))
    seller_states = keep_first(sources["sellers"], "seller_id", "seller_state")
    return ranked.join(seller_states, "seller_id", "left").selectExpr(
        "seller_id",
        "seller_state",
        "orders_count",
        "double(value) AS revenue",
        "revenue_rank",
        "avg_review_score",
        "late_rate_pct",
        "missed_limit_pct",
    )


def acquired_revenue(sources: Sources) -> DataFrame:
    """Compute leads, acquired sellers and their total revenue per marketing origin.

    A seller with multiple deals is attributed only to the origin of the earliest deal.
    """
    first_origin = F.min(label_or_unknown("origin")).alias("origin")
    origins = sources["mql"].groupBy("mql_id").agg(first_origin)
    hot_keys = sources.hot_keys("closed_deals", "mql_id")
    earliest_deal = F.min(expr("struct(won_date IS NULL, won_date, origin)"))
    seller_origins = materialize(
        lookup_join(sources["closed_deals"], origins, "mql_id", hot_keys, "inner")
        .filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(earliest_deal["origin"].alias("origin"))
    )
    order_row_counts = (
        sources["orders"].groupBy("order_id").agg(count("*").alias("copies"))
    )
    hot_keys = sources.hot_keys("order_items", "order_id")
    sales_by_origin = (
        lookup_join(
            _get_seller_items(sources, seller_origins),
            order_row_counts,
            "order_id",
            hot_keys,
            "inner",
        )
        .withColumn("item_total_value", expr("item_total_value * copies"))
        .groupBy("origin")
        .agg(
            count_distinct("seller_id").alias("sellers_selling"),
            revenue().alias("revenue"),
        )
    )
    metrics = join_summaries(
        lead_totals(sources, "origin")
        .groupBy("origin")
        .agg(leads_count().alias("mql_count")),
        seller_origins.groupBy("origin").agg(count("*").alias("sellers_won")),
        sales_by_origin,
        by=["origin"],
    )
    return metrics.fillna(0).withColumn("revenue_per_lead", expr("revenue / mql_count"))


def activation(sources: Sources, first_days: int = 90) -> DataFrame:
    """Compute each acquired seller's time to first sale, early revenue and declared revenue.

    Time is measured from the seller's first closed deal, and earlier sales are ignored.
    """
    acquired_sellers = materialize(
        sources["closed_deals"]
        .groupBy("seller_id")
        .agg(
            F.min("won_date").alias("won_at"),
            F.max("declared_monthly_revenue").alias("declared_monthly_revenue"),
        )
        .dropna(subset=["seller_id", "won_at"])
    )
    # Early revenue is revenue since the deal minus revenue since the `first_days` period ended.
    period_end = col("won_at") + make_dt_interval(lit(first_days))
    bounds = stack(lit(2), lit(1), "won_at", lit(-1), period_end).alias("sign", "at")
    early_sales = (
        _join_order_times(
            sources,
            _get_seller_items(sources, acquired_sellers).select("*", bounds),
            PURCHASED,
        )
        .groupBy("seller_id")
        .agg(
            F.min("next_event").alias("first_sale_at"),
            expr("sum(item_total_value * (sign * to_come)) AS early_value"),
        )
    )
    return acquired_sellers.join(early_sales, "seller_id", "left").select(
        *acquired_sellers.columns,
        "first_sale_at",
        days_between("won_at", "first_sale_at").alias("days_to_first_sale"),
        expr("double(coalesce(early_value, 0))").alias(f"revenue_{first_days}d"),
    )


def rolling_sales(
    sources: Sources, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute each seller's daily and rolling revenue for every day with sales.

    `window_sizes` are the lengths of the trailing windows, in calendar days.
    """
    daily = (
        sales(sources, "seller_id", "purchase_day", "item_total_value")
        .filter("seller_id IS NOT NULL AND purchase_day IS NOT NULL")
        .groupBy("seller_id", "purchase_day")
        .agg(orders_count().alias("orders_count"), exact_revenue().alias("value"))
    )
    # Each window partition has one row per day, so high-volume sellers cause no skew.
    day_window = Window.partitionBy("seller_id").orderBy("day_number")
    rolling_sums = [
        F.sum("value")
        .over(day_window.rangeBetween(1 - days, 0))
        .cast("double")
        .alias(f"revenue_{days}d")
        for days in window_sizes
    ]
    return daily.withColumn("day_number", unix_date("purchase_day")).select(
        "seller_id",
        "purchase_day",
        "orders_count",
        expr("double(value) AS revenue"),
        *rolling_sums,
    )


def shipping_lanes(sources: Sources) -> DataFrame:
    """Aggregate freight, delivery time and late rate by seller state and customer state."""
    lane_cols = ("seller_state", "customer_state")
    return (
        sales(
            sources,
            *lane_cols,
            "freight_value",
            "delivery_delay_days",
            "is_late_delivery",
        )
        .groupBy(*[or_unknown(column).alias(column) for column in lane_cols])
        .agg(
            orders_count().alias("orders_count"),
            mean_amount("freight_value").alias("avg_freight"),
            mean_per_unit("delivery_delay_days").alias("avg_delivery_days"),
            percent_of_sales("is_late_delivery").alias("late_rate_pct"),
        )
    )


def _get_seller_items(sources: Sources, sellers: DataFrame) -> DataFrame:
    """Inner-join order items to `sellers`, filtering out other items before the order join."""
    hot_keys = sources.hot_keys("order_items", "seller_id")
    return lookup_join(item_rows(sources), sellers, "seller_id", hot_keys, "inner")


def _join_order_times(
    sources: Sources, items: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add order event counts and the next event time as of each item's `at` timestamp.

    Every row of the item's order is one event, timed by `timestamp_col`.
    """
    events = sources["orders"].select("order_id", col(timestamp_col).alias("at"))
    return add_upcoming_events(
        items, events, "order_id", sources.hot_keys("order_items", "order_id")
    )
