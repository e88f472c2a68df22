"""Jobs that train a model on historical data and score later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.models import forecast, leads, orders, recommendations, segments
from martwright.sources.tables import Sources

DEFAULT_CUTOFF = date(2024, 7, 1)
DEFAULT_FORECAST_START = date(2024, 12, 1)


def late_delivery_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for orders on or after `cutoff`."""
    return orders.late_delivery(Sources.from_parquet(spark, folder), cutoff)


def delivery_days_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the delivery time in days for orders on or after `cutoff`."""
    return orders.delivery_days(Sources.from_parquet(spark, folder), cutoff)


def low_review_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a low review score for orders on or after `cutoff`."""
    return orders.low_review(Sources.from_parquet(spark, folder), cutoff)


def lead_conversion_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of conversion for leads on or after `cutoff`."""
    return leads.lead_conversion(Sources.from_parquet(spark, folder), cutoff)


def seller_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster sellers into five segments by volume, review score and lateness."""
    return segments.seller_segments(Sources.from_parquet(spark, folder))


def revenue_forecast(
    spark: SparkSession, folder: str, start: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily revenue per customer state, alongside actuals."""
    return forecast.revenue_forecast(Sources.from_parquet(spark, folder), start)


def product_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Recommend the top `k` products for each customer, excluding previous purchases."""
    return recommendations.recommend_products(Sources.from_parquet(spark, folder), k)
