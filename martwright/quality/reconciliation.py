"""Reconcile source totals against the stored fact tables to detect dropped or duplicated data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from martwright.functions.measures import item_total_value
from martwright.operators.combine import union_all
from martwright.sources.tables import Sources
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT
from martwright.warehouse.store import Warehouse

_UNMATCHED_REASONS = {"null_id": "id IS NULL", "no_parent": "parents IS NULL"}
_PARENT_JOIN_REASONS = {**_UNMATCHED_REASONS, "multiplied": "parents > 1"}
_ALLOCATION_REASONS = {
    **_UNMATCHED_REASONS,
    "no_items": "worth IS NULL",
    "no_value": "worth <= 0",
}


def reconcile(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Return the ID count, `source_total` and `warehouse_total` per measure and reason.

    Revenue and deals fan out across every order or lead row with the same ID. Payments are
    allocated across an order's sales, so they are dropped only if it has no sales or their total
    value is not positive. The totals match when the reason is 'carried'.
    """
    warehouse.require([ORDER_FACT, LEAD_FACT])
    items_df = sources["order_items"]
    order_fact_df = warehouse.table(ORDER_FACT)
    one = lit(1)
    revenue_df = _sum_by_id(
        "order_id",
        source=(items_df, item_total_value()),
        stored=(order_fact_df, col("item_total_value")),
        parents=(sources["orders"], one),
    )
    payments_df = _sum_by_id(
        "order_id",
        source=(sources["payments"], expr("coalesce(payment_value, 0)")),
        stored=(order_fact_df, col("allocated_payment_value")),
        parents=(sources["orders"], one),
        worth=(items_df, item_total_value()),
    )
    deals_df = _sum_by_id(
        "mql_id",
        source=(sources["closed_deals"], one),
        stored=(warehouse.table(LEAD_FACT), col("is_converted")),
        parents=(sources["mql"], one),
    )
    return union_all(
        [
            _summarize_by_reason("revenue", revenue_df, _PARENT_JOIN_REASONS),
            _summarize_by_reason("payments", payments_df, _ALLOCATION_REASONS),
            _summarize_by_reason("deals", deals_df, _PARENT_JOIN_REASONS),
        ]
    )


def _sum_by_id(id_column: str, **metrics: tuple[DataFrame, Column]) -> DataFrame:
    """Sum each metric per ID in `source`. A sum is null if its table does not contain the ID."""
    unioned_df = union_all(
        df.select(col(id_column).alias("id"), value.alias(name))
        for name, (df, value) in metrics.items()
    )
    totals_df = unioned_df.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
    return totals_df.filter("source IS NOT NULL")


def _summarize_by_reason(
    measure: str, totals_df: DataFrame, reasons: dict[str, str]
) -> DataFrame:
    first_match = coalesce(
        *(when(expr(condition), name) for name, condition in reasons.items())
    )
    decimal_sum = "sum(cast(stored AS decimal(38, 9)))"
    return totals_df.groupBy(
        lit(measure).alias("measure"),
        coalesce(first_match, lit("carried")).alias("reason"),
    ).agg(
        count("*").alias("ids_count"),
        expr("double(round(sum(source), 2)) AS source_total"),
        expr(f"double(round(coalesce({decimal_sum}, 0), 2)) AS warehouse_total"),
    )
