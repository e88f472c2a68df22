"""A read-only audit of a stored warehouse."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from martwright.operators.combine import union_all
from martwright.warehouse import catalog
from martwright.warehouse.schemas import (
    LEAD_FACT,
    ORDER_FACT,
    QUALITY_TABLE,
    TABLES,
    key_columns,
)
from martwright.warehouse.store import Warehouse

# Tables audited by default.
REQUIRED_TABLES = (
    ORDER_FACT,
    LEAD_FACT,
    "dim_date",
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_product_category",
    "dim_payment_type",
    "dim_order_status",
    QUALITY_TABLE,
)

_COUNT_COLUMNS = ("row_count", "null_keys", "duplicate_keys")


class InvalidWarehouseError(RuntimeError):
    """Raised when a warehouse fails validation. `problems` lists every failure."""

    def __init__(self, problems: list[str]) -> None:
        super().__init__("; ".join(problems))
        self.problems = problems


def audit(warehouse: Warehouse, tables: Collection[str] = REQUIRED_TABLES) -> DataFrame:
    """Report existence and row count per table and view, and null and duplicate keys per table."""
    counts_by_object = {
        (name, "table"): (
            _key_counts(warehouse, name) if warehouse.has_table(name) else None
        )
        for name in tables
    } | {
        (name, "view"): (
            _row_count(warehouse, name) if catalog.has_view(warehouse, name) else None
        )
        for name in catalog.VIEWS
    }
    placeholder_df = warehouse.spark.range(1).selectExpr(
        *[f"bigint(NULL) AS {name}" for name in _COUNT_COLUMNS]
    )
    report_df = union_all(
        (placeholder_df if counts is None else counts).withColumns(
            {
                "object_name": lit(name),
                "kind": lit(kind),
                "present": lit(counts is not None),
            }
        )
        for (name, kind), counts in counts_by_object.items()
    )
    return report_df.select("object_name", "kind", "present", *_COUNT_COLUMNS)


def validate(spark: SparkSession, path: str) -> None:
    """Raise `InvalidWarehouseError` on missing tables or views, or on null or duplicate keys."""
    failures_df = audit(Warehouse.open(spark, path), TABLES).filter(
        "NOT present OR null_keys > 0 OR duplicate_keys > 0"
    )
    problems = [
        (
            f"{row.object_name} has {row.null_keys} null and {row.duplicate_keys} repeated keys"
            if row.present
            else f"missing {row.kind} {row.object_name}"
        )
        for row in failures_df.collect()
    ]
    if problems:
        raise InvalidWarehouseError(problems)


def _key_counts(warehouse: Warehouse, table: str) -> DataFrame:
    primary_key = key_columns(table)
    has_null_key = " OR ".join(f"{column} IS NULL" for column in primary_key)
    rows_per_key = (
        warehouse.table(table).groupBy(*primary_key).agg(count("*").alias("copies"))
    )
    return rows_per_key.selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        f"coalesce(sum(copies) FILTER (WHERE {has_null_key}), 0) AS null_keys",
        "coalesce(sum(copies - 1), 0) AS duplicate_keys",
    )


def _row_count(warehouse: Warehouse, view: str) -> DataFrame:
    return catalog.view(warehouse, view).selectExpr("count(*) AS row_count")
