"""Available report filter values, and reports precomputed for every filter combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, expr, row_number

from martwright.functions.measures import exact_revenue
from martwright.operators.combine import union_all
from martwright.reports.marts import Mart
from martwright.reports.sales import KPI_COLUMNS, kpi_aggregates, sum_value_by_seller

_FILTER_COLUMNS = ("year", "customer_state")


def purchase_years(mart: Mart) -> DataFrame:
    """Return the distinct years with sales, in ascending order."""
    return _distinct_values(
        mart.sales("purchase_year").selectExpr("purchase_year AS year"), "year"
    )


def ordering_states(mart: Mart) -> DataFrame:
    """Return the distinct states of customers with sales, in ascending order."""
    return _distinct_values(mart.sales("customer_state"), "customer_state")


def customer_states(mart: Mart) -> DataFrame:
    """Return the distinct states of all accounts, with or without orders, in ascending order."""
    return _distinct_values(mart.customers(), "customer_state")


def lead_origins(mart: Mart) -> DataFrame:
    """Return the distinct lead origins, in ascending order."""
    return _distinct_values(mart.origins(), "origin")


def filter_values(mart: Mart) -> DataFrame:
    """Return the values of all four filters as `filter_name` and `filter_value`."""
    sales_df = _sales_with_year(mart)
    filter_dfs = [
        sales_df.selectExpr(
            "string(year) AS purchase_year", "customer_state AS ordering_state"
        ),
        mart.customers().select("customer_state"),
        mart.origins().selectExpr("origin AS lead_origin"),
    ]
    values_df = union_all(
        df.unpivot([], None, "filter_name", "filter_value") for df in filter_dfs
    )
    return values_df.dropna().distinct().orderBy("filter_name", "filter_value")


def sales_kpis_for_every_filter(mart: Mart) -> DataFrame:
    """Compute sales KPIs for each year and state combination; null means unfiltered."""
    sales_df = _explode_filter_combinations(_sales_with_year(mart, *KPI_COLUMNS))
    return sales_df.groupBy(*_FILTER_COLUMNS).agg(*kpi_aggregates())


def top_sellers_for_every_filter(mart: Mart, k: int = 10) -> DataFrame:
    """Return the top `k` sellers for each year and state combination; null means unfiltered."""
    sales_df = _sales_with_year(mart, "seller_ref", "item_total_value")
    totals_df = (
        _explode_filter_combinations(
            sum_value_by_seller(mart, sales_df, *_FILTER_COLUMNS)
        )
        .groupBy(*_FILTER_COLUMNS, "seller_id")
        .agg(exact_revenue().alias("revenue"))
    )
    # Spark applies the rank limit in every task before the shuffle, so no task sees all sellers.
    rank = row_number().over(
        Window.partitionBy(*_FILTER_COLUMNS).orderBy(desc("revenue"), "seller_id")
    )
    revenue = col("revenue").cast("double")
    ranked_df = totals_df.select(
        *_FILTER_COLUMNS, rank.alias("revenue_rank"), "seller_id", revenue
    )
    return ranked_df.filter(col("revenue_rank") <= k)


def _distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).filter(col(column).isNotNull()).distinct().orderBy(column)


def _sales_with_year(mart: Mart, *columns: str) -> DataFrame:
    sales_df = mart.sales("purchase_year", "customer_state", *columns)
    return sales_df.withColumnRenamed("purchase_year", "year")


def _explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Explode each row into one row per matching filter combination.

    Unlike `cube`, this preserves partitioning, so a later distinct count needs no extra shuffle.
    """
    for column in _FILTER_COLUMNS:
        values_expr = f"if({column} IS NULL, array({column}), array({column}, NULL))"
        df = df.withColumn(column, explode(expr(values_expr)))
    return df
