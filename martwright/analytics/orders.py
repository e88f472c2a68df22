"""Order backlog and payment reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lead, to_date, when

from martwright.functions.labels import clean_label
from martwright.sources.tables import Sources
from martwright.warehouse.summaries import (
    DELIVERED,
    ESTIMATED_DELIVERY,
    PURCHASED,
    item_summary,
    payment_summary,
)

# Statuses of orders that will never be delivered.
ABANDONED_STATUSES = ("canceled", "sold_out")


def open_backlog(orders: DataFrame) -> DataFrame:
    """Count new, undelivered and overdue orders per day, from the first purchase to the last.

    Orders are deduplicated by taking the latest value of each timestamp. An order is excluded if
    any of its rows has an abandoned status.

    Each order emits +1 on the day it enters a state and -1 on the day it leaves, which avoids
    joining orders to every day they stay open.
    """
    order_dates = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            to_date(F.max(PURCHASED)).alias("bought"),
            to_date(F.max(DELIVERED)).alias("delivered"),
            to_date(F.max(ESTIMATED_DELIVERY)).alias("promised"),
            count_if(clean_label("order_status").isin(*ABANDONED_STATUSES)).alias(
                "abandoned"
            ),
        )
        .filter("bought IS NOT NULL AND abandoned = 0")
        .withColumn("due", expr("if(promised < bought, bought, promised)"))
    )
    deltas = order_dates.selectExpr("""stack(4,
            bought, 1, 1, 0,
            if(delivered < bought, bought, delivered), 0, -1, 0,
            due, 0, 0, 1,
            CASE WHEN delivered < due THEN due WHEN delivered >= due THEN delivered END, 0, 0, -1
        ) AS (day, new, opened, overdue)""")
    daily = deltas.filter("day IS NOT NULL").groupBy("day")
    daily = daily.agg(
        *[F.sum(name).alias(name) for name in ("new", "opened", "overdue")]
    )

    # An unpartitioned window is safe: there is at most one row per day, regardless of order volume.
    day_window = Window.orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = daily.select(
        "day",
        "new",
        F.sum("opened").over(day_window).alias("open_orders"),
        F.sum("overdue").over(day_window).alias("overdue_orders"),
        lead("day").over(day_window).alias("next_change"),
        F.max(expr("if(new > 0, day, NULL)")).over(full_window).alias("last_day"),
    )
    return (
        intervals.filter("day <= last_day")
        .selectExpr(
            "*",
            "explode(sequence(day, least(next_change - 1, last_day))) AS calendar_day",
        )
        .withColumn("new_orders", expr("if(calendar_day = day, new, 0)"))
        .select("calendar_day", "new_orders", "open_orders", "overdue_orders")
    )


def reconcile_payments(sources: Sources) -> DataFrame:
    """Reconcile each order's item total against its payment total, exact to the cent."""
    totals = item_summary(sources["order_items"]).join(
        payment_summary(sources["payments"]), "order_id", "full"
    )
    match_status = (
        when(isnull("items_total"), "no_items")
        .when(isnull("payments_total"), "no_payment")
        .when(col("difference") > 0, "overpaid")
        .when(col("difference") < 0, "underpaid")
        .otherwise("matched")
    )
    return totals.selectExpr(
        "order_id",
        "cast(item_total_value AS decimal(28, 2)) AS items_total",
        "payment_value_total AS payments_total",
        "cast(payment_value_total - item_total_value AS decimal(28, 2)) AS difference",
    ).withColumn("verdict", match_status)
