"""Usage metrics for each dimension member in the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from martwright.operators.combine import union_all
from martwright.warehouse.dimensions import DIMENSIONS
from martwright.warehouse.schemas import (
    LEAD_FACT,
    ORDER_FACT,
    QUALITY_TABLE,
    TABLES,
    column_names,
)
from martwright.warehouse.store import Warehouse

_MEMBER_KEY_COLUMNS = ["table_name", "member_key"]
_METRIC_COLUMNS = ("sales_count", "leads_count", "paid", "reviews", "deals")


def member_usage(warehouse: Warehouse) -> DataFrame:
    """Return sales and lead metrics per dimension member, plus one row per quality check result.

    `member` is the dimension's second column and `detail` is its last, if that is a string. Dates
    are matched on purchase date and first contact date. Quality rows have null keys and metrics.
    """
    sales = _explode_dimension_keys(
        warehouse.table(ORDER_FACT).withColumnRenamed("purchase_date_key", "date_key"),
        "1 AS sales_count",
        "allocated_payment_value AS paid",
        "review_count AS reviews",
    )
    leads = _explode_dimension_keys(
        warehouse.table(LEAD_FACT).withColumnRenamed(
            "first_contact_date_key", "date_key"
        ),
        "1 AS leads_count",
        "is_converted AS deals",
    )
    sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    usage_df = union_all([sales, leads]).groupBy(*_MEMBER_KEY_COLUMNS).agg(*sums)
    members = union_all(_read_members(warehouse, name) for name in DIMENSIONS)
    quality_df = warehouse.table(QUALITY_TABLE).selectExpr(
        f"'{QUALITY_TABLE}' AS table_name", "check_name AS member", "value AS detail"
    )
    return union_all(
        [
            members.join(usage_df, _MEMBER_KEY_COLUMNS, "left").fillna(
                0, _METRIC_COLUMNS
            ),
            quality_df,
        ]
    )


def _explode_dimension_keys(fact_df: DataFrame, *metric_exprs: str) -> DataFrame:
    """Emit each fact row's metrics once per dimension key, so the fact is scanned only once."""
    keys = {name: column_names(name)[0] for name in DIMENSIONS}
    key_structs = [
        struct(
            lit(name).alias("table_name"), col(key).cast("bigint").alias("member_key")
        )
        for name, key in keys.items()
        if key in fact_df.columns
    ]
    return fact_df.select(inline(array(*key_structs)), *map(expr, metric_exprs))


def _read_members(warehouse: Warehouse, dimension: str) -> DataFrame:
    columns = column_names(dimension)
    detail_expr = (
        columns[-1] if TABLES[dimension][columns[-1]] == "string" else "string(NULL)"
    )
    return warehouse.table(dimension).selectExpr(
        f"'{dimension}' AS table_name",
        f"bigint({columns[0]}) AS member_key",
        f"string({columns[1]}) AS member",
        f"{detail_expr} AS detail",
    )
