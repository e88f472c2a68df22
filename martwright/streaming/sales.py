"""Streaming sales totals and payment summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, year

from martwright.functions.labels import or_unknown
from martwright.functions.times import year_month
from martwright.sources.tables import Sources
from martwright.storage import files
from martwright.storage.keyed_rows import HashClusteredTable
from martwright.storage.scratch import materialize
from martwright.storage.table import StoredTable
from martwright.streaming.live_table import LiveTable, add_to_totals, deduplicate_stream
from martwright.warehouse.sales import order_rows
from martwright.warehouse.summaries import (
    PURCHASED,
    amount_paid,
    item_summary,
    payment_type_group,
    clean_payments,
)

_GROUP_COLUMNS = ["year_month", "customer_state"]


def monthly_sales(items_df: DataFrame, static_sources: Sources, path: str) -> LiveTable:
    """Build a live table of items sold and exact `revenue` by purchase month and customer state.

    Orders and customers are static. They are joined into a lookup table on the first call, and on
    later calls only if their files have changed. An order must be stored before its items arrive:
    unmatched items are dropped and never reprocessed.

    The stream itself is stateless. Each micro-batch is aggregated by order, joined to the lookup
    rows for just those orders, and added to the running totals.
    """
    version = files.fingerprint(static_sources["orders"], static_sources["customers"])
    order_lookup = HashClusteredTable(
        static_sources.spark, f"{path}/orders/{version}", "order_id"
    )
    if not order_lookup.exists():
        month = year_month(year(PURCHASED), F.month(PURCHASED)).alias("year_month")
        customer_state = or_unknown("customer_state").alias("customer_state")
        orders_df = order_rows(static_sources, {"customer_state"})
        order_lookup.append(
            orders_df.groupBy("order_id", month, customer_state).count()
        )

    def apply_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
        item_totals_df = materialize(item_summary(batch_df))
        deltas_df = item_totals_df.join(
            order_lookup.near(item_totals_df), "order_id"
        ).selectExpr(
            *_GROUP_COLUMNS,
            "units * count AS items_count",
            "item_total_value * count AS revenue",
        )
        add_to_totals(table, deltas_df, _GROUP_COLUMNS, batch_id)

    return LiveTable(items_df, "append", apply_batch, path)


def payment_summary(payments_df: DataFrame, path: str) -> LiveTable:
    """Build a live table with one payment summary per order, ignoring exact duplicate payments."""
    summary_df = (
        clean_payments(deduplicate_stream(payments_df.filter("order_id IS NOT NULL")))
        .groupBy("order_id")
        .agg(
            count("*").alias("payments_count"),
            amount_paid().alias("payment_value_total"),
            F.max("payment_installments").alias("payment_installments_max"),
            payment_type_group().alias("payment_type_group"),
        )
    )
    return LiveTable(summary_df, "update", StoredTable.upsert, path, key="order_id")
