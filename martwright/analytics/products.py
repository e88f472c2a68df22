"""Category revenue growth and ABC classification of products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from martwright.functions.labels import or_unknown
from martwright.functions.measures import exact_revenue
from martwright.functions.times import month_label
from martwright.operators.ranking import add_running_total
from martwright.sources.tables import Sources
from martwright.warehouse.sales import sales


def category_growth(sources: Sources) -> DataFrame:
    """Compute monthly category revenue with prior-month, prior-year and year-to-date values."""
    monthly = (
        sales(sources, "category", "purchase_month", "item_total_value")
        .filter("purchase_month IS NOT NULL")
        .groupBy(
            or_unknown("category").alias("category"),
            col("purchase_month").alias("month"),
        )
        .agg(exact_revenue().alias("value"))
    )
    # Each window partition has one row per month, so high-volume categories cause no skew.
    month_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", expr("month div 12")).orderBy("month")

    def lag_revenue(months: int) -> Column:
        prior_revenue = F.sum("value").over(month_window.rangeBetween(-months, -months))
        return coalesce(prior_revenue.cast("double"), lit(0.0))

    return monthly.select(
        "category",
        month_label("month").alias("year_month"),
        col("value").cast("double").alias("revenue"),
        lag_revenue(1).alias("previous_month_revenue"),
        lag_revenue(12).alias("previous_year_revenue"),
        F.sum("value").over(ytd_window).cast("double").alias("year_to_date_revenue"),
    )


def revenue_classes(
    sources: Sources, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        sales(sources, "product_id", "item_total_value")
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(exact_revenue().alias("value"))
    )
    preceding_scaled = (col("running") - col("value")).cast("decimal(32, 2)") * 100
    total = col("total").cast("decimal(32, 2)")
    revenue_class = (
        when(preceding_scaled < total * a_percent, "A")
        .when(preceding_scaled < total * b_percent, "B")
        .otherwise("C")
    )
    return add_running_total(
        product_revenue, "value", [desc("value"), "product_id"]
    ).select(
        "product_id",
        col("value").cast("double").alias("revenue"),
        col("position").alias("revenue_rank"),
        col("running").cast("double").alias("cumulative_revenue"),
        revenue_class.alias("revenue_class"),
    )
