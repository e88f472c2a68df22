"""Reports on data quality check results and warehouse completeness."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, isnull

from martwright.functions.measures import leads_count
from martwright.operators.combine import union_all
from martwright.quality.checks import AREAS
from martwright.reports.marts import Mart


def quality_kpis(mart: Mart) -> DataFrame:
    """Return one row with counts of checks, areas, orphaned rows and missing-value checks."""
    return mart.quality_outline(["relationships"]).selectExpr(
        "count(*) AS total_checks",
        "count(DISTINCT area) AS areas_count",
        "coalesce(sum(if(area = 'relationships', try_cast(value AS bigint), 0)), 0)"
        " AS relationship_issues",
        "count_if(area = 'missing') AS missing_checks",
    )


def checks_by_area(mart: Mart) -> DataFrame:
    """Count the checks in each area."""
    return mart.quality().groupBy("area").agg(count("*").alias("checks_count"))


def area_values(mart: Mart, areas: Collection[str] = AREAS) -> DataFrame:
    """Return numeric check values in `areas` for charts, ascending. Non-numeric values become 0."""
    return (
        mart.quality(areas)
        .withColumn("value_num", expr("coalesce(try_cast(value AS double), 0)"))
        .withColumn("checks_count", count("*").over(Window.partitionBy("area")))
        .orderBy("value_num", "area", "check_name")
    )


def completeness(mart: Mart) -> DataFrame:
    """Count the orders, products and converted leads in the model that have missing data."""
    incomplete_orders_df = (
        mart.sales("payment_value_total", "review_count")
        .withColumn("unpaid", isnull("payment_value_total"))
        .withColumn("unreviewed", isnull("review_count"))
        .filter("unpaid OR unreviewed")
        .select("order_id", "unpaid", "unreviewed")
        .distinct()
    )
    unmatched_leads_df = mart.leads("seller_ref").filter(
        "is_converted = 1 AND seller_ref IS NULL"
    )
    count_dfs = [
        incomplete_orders_df.selectExpr(
            "count_if(unpaid) AS orders_without_payment",
            "count_if(unreviewed) AS orders_without_review",
        ),
        mart.products().selectExpr(
            "count_if(category_key IS NULL) AS products_without_category"
        ),
        unmatched_leads_df.agg(
            leads_count().alias("converted_leads_without_seller_key")
        ),
    ]
    return union_all(
        df.unpivot([], df.columns, "check_name", "value") for df in count_dfs
    )
