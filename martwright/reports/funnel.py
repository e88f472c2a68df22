"""Marketing funnel reports on lead-to-seller conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from martwright.functions.labels import or_unknown
from martwright.functions.measures import (
    conversion_percent,
    converted_count,
    leads_count,
    mean_amount,
    mean_per_unit,
    round_measure,
)
from martwright.functions.times import (
    month_from_date_key,
    year_from_date_key,
    year_month,
)
from martwright.reports.marts import Mart


def funnel_kpis(mart: Mart, origin: str | None = None) -> DataFrame:
    """Return lead count, deal count, conversion rate and average days to convert in one row."""
    return mart.leads("conversion_delay_days", origin=origin).agg(
        *_conversion_metrics("conversion_rate"),
        _avg_days_to_convert().alias("avg_conversion_delay"),
    )


def lead_funnel(mart: Mart, origin: str | None = None) -> DataFrame:
    """Compute conversion, days to convert and declared revenue per origin, most leads first."""
    return (
        mart.leads(
            "origin", "conversion_delay_days", "declared_monthly_revenue", origin=origin
        )
        .groupBy("origin")
        .agg(
            *_conversion_metrics(),
            _avg_days_to_convert().alias("avg_conversion_delay_days"),
            _avg_declared_revenue(),
        )
        .orderBy(desc("mql_count"), "origin")
    )


def leads_by_origin(mart: Mart, origin: str | None = None) -> DataFrame:
    """Count leads per origin, in descending order of count."""
    return lead_funnel(mart, origin).select("origin", "mql_count")


def conversion_by_origin(mart: Mart, origin: str | None = None) -> DataFrame:
    """Compute conversion metrics and average days to convert per origin, most leads first."""
    return lead_funnel(mart, origin).drop("avg_declared_monthly_revenue")


def monthly_lead_conversion(mart: Mart) -> DataFrame:
    """Compute lead conversion by month of first contact, regardless of when the deal was won."""
    date_column = "first_contact_date_key"
    return (
        mart.leads(date_column)
        .filter(col(date_column).isNotNull())
        .withColumns(
            {
                "year": year_from_date_key(date_column),
                "month": month_from_date_key(date_column),
            }
        )
        .groupBy("year", "month")
        .agg(year_month("year", "month").alias("year_month"), *_conversion_metrics())
        .orderBy("year", "month")
        .drop("year", "month")
    )


def conversion_by_segment(
    mart: Mart, origin: str | None = None, min_leads: int = 5, k: int = 15
) -> DataFrame:
    """Return the top `k` business segments by conversion rate, with average declared revenue.

    Only closed deals have a segment, so every known segment converts at 100% and all other leads
    are grouped under 'unknown'. Ties are broken by segment name.
    """
    return (
        mart.leads("business_segment", "declared_monthly_revenue", origin=origin)
        .groupBy(or_unknown("business_segment").alias("business_segment"))
        .agg(*_conversion_metrics(), _avg_declared_revenue())
        .filter(col("mql_count") >= min_leads)
        .orderBy(desc("conversion_rate_pct"), "business_segment")
        .limit(k)
    )


def top_sales_reps(mart: Mart, origin: str | None = None, k: int = 15) -> DataFrame:
    """Return the top `k` sales representatives by deals won."""
    return (
        mart.leads("sr_id", origin=origin)
        .groupBy(or_unknown("sr_id").alias("sr_id"))
        .agg(converted_count().alias("converted_count"))
        .orderBy(desc("converted_count"), "sr_id")
        .limit(k)
    )


def _conversion_metrics(rate_alias: str = "conversion_rate_pct") -> list[Column]:
    return [
        leads_count().alias("mql_count"),
        converted_count().alias("converted_count"),
        round_measure(conversion_percent()).alias(rate_alias),
    ]


def _avg_days_to_convert() -> Column:
    return round_measure(mean_per_unit("conversion_delay_days"))


def _avg_declared_revenue() -> Column:
    return round_measure(mean_amount("declared_monthly_revenue")).alias(
        "avg_declared_monthly_revenue"
    )
