"""Jobs that build the star schema or its individual components."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions.times import date_key
from martwright.operators.combine import union_all
from martwright.plans.reports import DEFAULT_ORIGIN, DEFAULT_STATE, DEFAULT_YEAR
from martwright.quality.reconciliation import reconcile
from martwright.reports.dashboard import dashboard
from martwright.reports.usage import member_usage
from martwright.sources.schemas import LATE_ROWS, LINE_NO
from martwright.sources.tables import Sources, read_parquet_source
from martwright.storage.scratch import scratch_folder, scratch_scope
from martwright.storage.table import StoredTable
from martwright.warehouse import catalog, facts, sales, summaries, validation
from martwright.warehouse.dimensions import (
    LEAD_LABEL_DIMENSIONS,
    build_dimension,
    build_dimensions,
)
from martwright.warehouse.leads import leads
from martwright.warehouse.load import load_warehouse
from martwright.warehouse.merge import merge_late_rows
from martwright.warehouse.schemas import TABLES
from martwright.warehouse.store import Warehouse

QUARTERLY_SALES_BY_SELLER_STATE = """
    SELECT d.year,
           d.quarter,
           coalesce(s.seller_state, 'unknown') AS seller_state,
           count(DISTINCT f.order_id) AS orders_count,
           double(sum(f.item_total_value)) AS revenue,
           avg(f.approval_delay_hours) AS avg_approval_hours
    FROM fact_order_performance f
    JOIN dim_order_status o USING (order_status_key)
    LEFT JOIN dim_seller s USING (seller_key)
    LEFT JOIN dim_date d ON d.date_key = f.purchase_date_key
    WHERE o.order_status = :status
    GROUP BY ALL
"""


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the conformed date dimension from every date in the sources."""
    return build_dimension(Sources.from_parquet(spark, folder), "dim_date")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from the first row per account, keyed in source order."""
    return build_dimension(Sources.from_parquet(spark, folder), "dim_customer")


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension: marketplace sellers in source order, then deal-only sellers."""
    return build_dimension(Sources.from_parquet(spark, folder), "dim_seller")


def dim_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of categories in use, with English names where available."""
    return build_dimension(Sources.from_parquet(spark, folder), "dim_product_category")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from the first row per product, with its category key."""
    return build_dimension(Sources.from_parquet(spark, folder), "dim_product")


def dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payment type dimension, with fixed members for mixed and unknown payments."""
    return build_dimension(Sources.from_parquet(spark, folder), "dim_payment_type")


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of normalized order statuses."""
    return build_dimension(Sources.from_parquet(spark, folder), "dim_order_status")


def dim_lead_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Union the origin, segment, lead type and behaviour profile dimensions."""
    dimensions = build_dimensions(
        Sources.from_parquet(spark, folder), LEAD_LABEL_DIMENSIONS
    )
    return union_all(
        df.toDF("label_key", "label").select(lit(name).alias("dimension"), "*")
        for name, df in dimensions.items()
    )


def dim_sales_team(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales team dimension from the pairs of reps who qualified and closed deals."""
    return build_dimension(Sources.from_parquet(spark, folder), "dim_sales_team")


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments to one row per order."""
    return summaries.payment_summary(Sources.from_parquet(spark, folder)["payments"])


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reviews to one row per order."""
    return summaries.review_summary(Sources.from_parquet(spark, folder)["reviews"])


def allocate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's payments to its items in proportion to item value."""
    sources = Sources.from_parquet(spark, folder)
    columns = (
        "order_id",
        "order_item_id",
        "product_id",
        "item_total_value",
        "payment_value_total",
    )
    allocated_df = sales.allocate_payments(
        sources, sales.single_sales(sources, *columns)
    )
    return allocated_df.select(*columns, "allocated_payment_value")


def delivery_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delivery time, delay vs. estimate, late flag and approval delay per order row."""
    measures = {
        "purchase_date_key": date_key(summaries.PURCHASED),
        **summaries.delivery_measures(),
    }
    orders_df = Sources.from_parquet(spark, folder)["orders"]
    return orders_df.withColumns(measures).select("order_id", *measures)


def lead_conversion_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion flag and days to convert for each lead."""
    return leads(Sources.from_parquet(spark, folder)).select(
        "mql_id",
        "first_contact_date_key",
        "won_date_key",
        "is_converted",
        "conversion_delay_days",
    )


def fact_order_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and write the order fact table, with one row per item sold."""
    sources = Sources.from_parquet(spark, folder)
    return _write_fact(sources, facts.order_fact, facts.ORDER_FACT_DIMENSIONS, output)


def fact_lead_conversion(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and write the lead fact table, with one row per lead, converted or not."""
    sources = Sources.from_parquet(spark, folder)
    return _write_fact(sources, facts.lead_fact, facts.LEAD_FACT_DIMENSIONS, output)


def warehouse_sql(
    spark: SparkSession,
    folder: str,
    statement: str = QUARTERLY_SALES_BY_SELLER_STATE,
    parameters: Mapping[str, object] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the warehouse and run a SQL query on it. Defaults to delivered sales per quarter."""
    if parameters is None:
        parameters = {"status": "delivered"}
    return catalog.run_sql(
        _load_from_parquet(spark, folder, output), statement, parameters
    )


def warehouse_validation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, then audit its required tables and its views."""
    return validation.audit(_load_from_parquet(spark, folder, output))


def warehouse_key_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, then audit the keys of all 15 tables, including lead label dimensions."""
    audit_df = validation.audit(
        _load_from_parquet(spark, folder, output), TABLES
    ).filter("kind = 'table'")
    return audit_df.drop("kind").withColumnRenamed("object_name", "table_name")


def warehouse_dashboard(
    spark: SparkSession,
    folder: str,
    year: int | None = DEFAULT_YEAR,
    state: str | None = DEFAULT_STATE,
    origin: str | None = DEFAULT_ORIGIN,
    output: str | None = None,
) -> DataFrame:
    """Load the warehouse, then compute every dashboard report from warehouse tables only."""
    return dashboard(_load_from_parquet(spark, folder, output), year, state, origin)


def warehouse_reconciliation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, then reconcile its totals against the sources by discrepancy reason."""
    return reconcile(
        Sources.from_parquet(spark, folder), _load_from_parquet(spark, folder, output)
    )


def warehouse_incremental_load(
    spark: SparkSession, folder: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Load the warehouse, merge late-arriving rows in batches, and report member usage."""
    path = output or scratch_folder(spark, "warehouse")
    load_warehouse(Sources.from_parquet(spark, folder), path, mergeable=True)
    late_df = read_parquet_source(spark, folder, LATE_ROWS)
    min_line, max_line = (
        line or 0 for line in late_df.agg(F.min(LINE_NO), F.max(LINE_NO)).first()
    )
    batch_size = (max_line - min_line) // batches + 1
    for start in range(min_line, max_line + 1, batch_size):
        end = min(start + batch_size - 1, max_line)
        merge_late_rows(path, late_df.filter(col(LINE_NO).between(start, end)))
    return member_usage(Warehouse.open(spark, path))


def _load_from_parquet(
    spark: SparkSession, folder: str, output: str | None
) -> Warehouse:
    path = output or scratch_folder(spark, "warehouse")
    return load_warehouse(Sources.from_parquet(spark, folder), path)


def _write_fact(
    sources: Sources,
    build_fact: Callable[[Sources, facts.Dimensions], DataFrame],
    dimensions: Collection[str],
    output: str | None,
) -> DataFrame:
    table = StoredTable(sources.spark, output or scratch_folder(sources.spark, "fact"))
    with scratch_scope():
        table.replace(build_fact(sources, build_dimensions(sources, dimensions)))
    return table.read()
