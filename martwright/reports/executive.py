"""Executive KPIs across sales and marketing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct

from martwright.functions.measures import (
    conversion_percent,
    leads_count,
    mean_per_unit,
    orders_count,
    percent_of_sales,
    revenue,
    round_measure,
)
from martwright.operators.combine import join_summaries
from martwright.reports.marts import Mart
from martwright.reports.sales import count_active_sellers


def executive_kpis(mart: Mart) -> DataFrame:
    """Return sales, satisfaction, late delivery and lead conversion KPIs in one row.

    Customers are counted by account. Sellers are counted in a separate pass to avoid a fan-out
    between the accounts and sellers of a duplicate order ID.
    """
    sales_df = mart.sales(
        "customer_ref", "item_total_value", "review_score_avg", "is_late_delivery"
    )
    totals_df = sales_df.agg(
        revenue().alias("total_revenue"),
        orders_count().alias("orders_count"),
        count_distinct("customer_ref").alias("customers_count"),
        round_measure(mean_per_unit("review_score_avg")).alias("avg_review_score"),
        round_measure(percent_of_sales("is_late_delivery")).alias(
            "late_delivery_rate_pct"
        ),
    )
    return join_summaries(
        totals_df, count_active_sellers(mart), lead_kpis(mart)
    ).select(
        "total_revenue",
        "orders_count",
        "customers_count",
        "sellers_count",
        "avg_review_score",
        "late_delivery_rate_pct",
        "mql_count",
        "conversion_rate_pct",
    )


def lead_kpis(mart: Mart) -> DataFrame:
    """Return the total lead count and conversion rate in one row."""
    return mart.leads().agg(
        leads_count().alias("mql_count"),
        round_measure(conversion_percent()).alias("conversion_rate_pct"),
    )
