"""Standard reports over a source folder or a stored warehouse. Pass None to disable a filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.reports import delivery, executive, filters, funnel, sales
from martwright.reports.marts import open_mart

# Default report filter values.
DEFAULT_YEAR = 2024
DEFAULT_STATE = "KAV"
DEFAULT_ORIGIN = "search_ads"


def vw_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, revenue, review score, delivery time and lateness per month."""
    return sales.monthly_sales(open_mart(spark, folder))


def vw_category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders, revenue, review score and lateness per category."""
    return sales.category_performance(open_mart(spark, folder))


def vw_lead_funnel(
    spark: SparkSession, folder: str, origin: str | None = None
) -> DataFrame:
    """Return leads, deals, time to convert and declared revenue per origin."""
    return funnel.lead_funnel(open_mart(spark, folder), origin)


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-level sales and marketing KPIs in one row."""
    return executive.executive_kpis(open_mart(spark, folder))


def executive_lead_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the two top-level marketing KPIs, which need no sales data."""
    return executive.lead_kpis(open_mart(spark, folder))


def slice_order_fact(
    spark: SparkSession,
    folder: str,
    year: int | None = DEFAULT_YEAR,
    state: str | None = DEFAULT_STATE,
) -> DataFrame:
    """Return the sales fact rows for a purchase year and customer state."""
    return sales.slice_sales(open_mart(spark, folder), year, state)


def sales_kpis(
    spark: SparkSession, folder: str, year: int | None = None, state: str | None = None
) -> DataFrame:
    """Return revenue, orders, active sellers and average payment in one row."""
    return sales.sales_kpis(open_mart(spark, folder), year, state)


def top_categories(
    spark: SparkSession,
    folder: str,
    year: int | None = DEFAULT_YEAR,
    state: str | None = DEFAULT_STATE,
) -> DataFrame:
    """Return the top 15 categories by revenue for a purchase year and customer state."""
    return sales.top_categories(open_mart(spark, folder), year, state)


def top_sellers(
    spark: SparkSession, folder: str, year: int | None = None, state: str | None = None
) -> DataFrame:
    """Return the top 10 sellers by revenue."""
    return sales.top_sellers(open_mart(spark, folder), year, state)


def orders_by_state(
    spark: SparkSession, folder: str, year: int | None = None
) -> DataFrame:
    """Count orders per customer state."""
    return sales.orders_by_state(open_mart(spark, folder), year)


def payment_type_mix(
    spark: SparkSession, folder: str, year: int | None = None, state: str | None = None
) -> DataFrame:
    """Count orders per payment type."""
    return sales.payment_type_mix(open_mart(spark, folder), year, state)


def delivery_kpis(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return review score, delivery time, late delivery rate and orders in one row."""
    return delivery.delivery_kpis(open_mart(spark, folder), state)


def late_vs_review(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Compare review scores for late and on-time deliveries."""
    return delivery.late_vs_review(open_mart(spark, folder), state)


def delivery_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average delivery time per customer state that meets the minimum order count."""
    return delivery.delivery_time_by_state(open_mart(spark, folder))


def late_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the late delivery rate per customer state that meets the minimum order count."""
    return delivery.late_rate_by_state(open_mart(spark, folder))


def review_score_distribution(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return a histogram of review scores over the items sold."""
    return delivery.review_score_distribution(open_mart(spark, folder), state)


def lowest_rated_categories(
    spark: SparkSession, folder: str, state: str | None = None
) -> DataFrame:
    """Return the 15 lowest-rated categories that meet the minimum order count."""
    return delivery.lowest_rated_categories(open_mart(spark, folder), state)


def monthly_lead_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return lead count and conversion rate by month of first contact."""
    return funnel.monthly_lead_conversion(open_mart(spark, folder))


def funnel_kpis(
    spark: SparkSession, folder: str, origin: str | None = DEFAULT_ORIGIN
) -> DataFrame:
    """Return leads, deals, conversion rate and time to convert for one origin."""
    return funnel.funnel_kpis(open_mart(spark, folder), origin)


def leads_by_origin(
    spark: SparkSession, folder: str, origin: str | None = None
) -> DataFrame:
    """Count leads per origin."""
    return funnel.leads_by_origin(open_mart(spark, folder), origin)


def conversion_by_origin(
    spark: SparkSession, folder: str, origin: str | None = None
) -> DataFrame:
    """Return conversion rate and time to convert per origin."""
    return funnel.conversion_by_origin(open_mart(spark, folder), origin)


def conversion_by_segment(
    spark: SparkSession, folder: str, origin: str | None = None
) -> DataFrame:
    """Return conversion and declared revenue for the top 15 business segments."""
    return funnel.conversion_by_segment(open_mart(spark, folder), origin)


def top_sales_reps(
    spark: SparkSession, folder: str, origin: str | None = None
) -> DataFrame:
    """Return the top 15 sales representatives by deals won."""
    return funnel.top_sales_reps(open_mart(spark, folder), origin)


def report_filter_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the years, states and origins available as report filters."""
    return filters.filter_values(open_mart(spark, folder))


def sales_kpis_every_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute sales KPIs for every year and state combination, for dashboard lookups."""
    return filters.sales_kpis_for_every_filter(open_mart(spark, folder))


def top_sellers_every_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute the top 10 sellers for every year and state combination, for dashboard lookups."""
    return filters.top_sellers_for_every_filter(open_mart(spark, folder))
