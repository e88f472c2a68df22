"""Streaming marketing funnel.

A deal changes how all earlier rows for its lead are counted, and can arrive before the lead. To
avoid a stream-stream join, a state table tracks lead and deal counts per ID. Each micro-batch reads
the state for its affected IDs and adds the resulting deltas to the funnel totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, month, year

from martwright.functions.labels import label_or_unknown
from martwright.functions.times import year_month
from martwright.operators.combine import union_all
from martwright.storage.keyed_rows import HashClusteredTable
from martwright.storage.scratch import materialize
from martwright.storage.table import StoredTable
from martwright.streaming.live_table import LiveTable, add_to_totals

_GROUP_COLUMNS = ["year_month", "origin"]


def lead_conversion(leads_df: DataFrame, deals_df: DataFrame, path: str) -> LiveTable:
    """Build a live table of lead and conversion counts by first contact month and origin."""
    contact_date = col("first_contact_date")
    events_df = union_all(
        [
            leads_df.filter(contact_date.isNotNull()).select(
                "mql_id",
                year_month(year(contact_date), month(contact_date)).alias("year_month"),
                label_or_unknown("origin").alias("origin"),
            ),
            # Deal events have a null month and origin.
            deals_df.select("mql_id").dropna(),
        ]
    )
    state_table = HashClusteredTable(leads_df.sparkSession, f"{path}/ledger", "mql_id")

    def apply_batch(
        funnel_table: StoredTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        new_df = materialize(batch_df.groupBy("mql_id", *_GROUP_COLUMNS).count())
        state_table.append(new_df.withColumn("batch_id", lit(batch_id)), batch_id)
        prior_df = state_table.near(new_df).filter(col("batch_id") < batch_id)
        add_to_totals(
            funnel_table,
            _compute_count_deltas(prior_df, new_df),
            _GROUP_COLUMNS,
            batch_id,
        )

    return LiveTable(events_df, "append", apply_batch, path)


def _compute_count_deltas(prior_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the lead and conversion count deltas that `new_df` contributes to each group."""
    prior_df = prior_df.join(new_df.select("mql_id"), "mql_id", "left_semi")
    counts_df = (
        union_all(
            [
                new_df.selectExpr("*", "0L AS before"),
                prior_df.selectExpr("*", "count AS before"),
            ]
        )
        .groupBy("mql_id", *_GROUP_COLUMNS)
        .agg(F.sum("before").alias("before"), F.sum("count").alias("after"))
    )
    # After aggregation, each ID has at most one row per group regardless of its input row count.
    lead_window = Window.partitionBy("mql_id")
    deal_counts = {
        f"deals_{count_column}": F.sum(
            expr(f"if(origin IS NULL, {count_column}, 0)")
        ).over(lead_window)
        for count_column in ("before", "after")
    }
    return (
        counts_df.withColumns(deal_counts)
        .filter("origin IS NOT NULL")
        .selectExpr(
            *_GROUP_COLUMNS,
            "after * greatest(deals_after, 1) - before * greatest(deals_before, 1) AS mql_count",
            "after * deals_after - before * deals_before AS converted_count",
        )
    )
