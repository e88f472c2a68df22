"""Analytics jobs for sellers, orders, products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.analytics import customers, orders, products, sellers, sketches
from martwright.analytics.baskets import Baskets
from martwright.sources.tables import Sources
from martwright.storage.scratch import scratch_folder
from martwright.storage.table import StoredTable


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, reviews, late deliveries and missed shipping deadlines per seller."""
    return sellers.scorecard(Sources.from_parquet(spark, folder))


def acquired_seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the marketplace revenue attributed to each marketing origin."""
    return sellers.acquired_revenue(Sources.from_parquet(spark, folder))


def seller_activation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each acquired seller's time to first sale and sales in the first 90 days."""
    return sellers.activation(Sources.from_parquet(spark, folder))


def seller_rolling_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per seller with rolling 7-day and 28-day totals."""
    return sellers.rolling_sales(Sources.from_parquet(spark, folder))


def shipping_lane_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return freight, delivery time and lateness per origin and destination state."""
    return sellers.shipping_lanes(Sources.from_parquet(spark, folder))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily backlog of undelivered and overdue orders."""
    return orders.open_backlog(Sources.from_parquet(spark, folder)["orders"])


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's item total against its payments."""
    return orders.reconcile_payments(Sources.from_parquet(spark, folder))


def category_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly revenue per category with prior periods."""
    return products.category_growth(Sources.from_parquet(spark, folder))


def product_revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue and classify them by cumulative revenue share."""
    return products.revenue_classes(Sources.from_parquet(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first purchase month."""
    return customers.cohort_retention(Sources.from_parquet(spark, folder))


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per customer."""
    return customers.value_scores(Sources.from_parquet(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer accounts that are transitively linked by person IDs."""
    return customers.identity_groups(Sources.from_parquet(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return co-purchased product pairs and their lift."""
    return Baskets(Sources.from_parquet(spark, folder)).bought_together()


def product_copurchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return Baskets(Sources.from_parquet(spark, folder)).copurchase_rank()


def approx_sales_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store monthly sketches, and estimate distinct orders, customers and sellers from them."""
    sketch_table = StoredTable(spark, output or scratch_folder(spark, "reach"))
    sketch_table.replace(sketches.monthly_reach(Sources.from_parquet(spark, folder)))
    return sketches.reach_by_period(sketch_table.read())


def approx_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail delivery times per customer state."""
    return sketches.delivery_percentiles(Sources.from_parquet(spark, folder))


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with at least 0.1% of units sold. Scales to any catalogue size."""
    return sketches.frequent_products(
        Sources.from_parquet(spark, folder)["order_items"]
    )
