"""Forward as-of joins between timestamps and events, without a per-key cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from martwright.operators.combine import union_all
from martwright.operators.ranking import add_running_total
from martwright.operators.skew import HotKeys, lookup_join
from martwright.storage.scratch import materialize, materialize_and_clean_up


def add_upcoming_events(
    probes: DataFrame, events: DataFrame, key: str, hot_keys: HotKeys
) -> DataFrame:
    """Add each probe's total (`events`) and upcoming (`to_come`) event counts and `next_event`.

    Both inputs need `key` and `at`; an event at the probe's timestamp counts as upcoming. Rows with
    null timestamps are dropped, as are probes whose key has no events. `hot_keys` holds the hot
    keys of `probes`.
    """
    probes, events = probes.dropna(subset="at"), events.select(key, "at").dropna()
    event_ranges = events.groupBy(key).agg(
        count("*").alias("events"),
        F.min("at").alias("_first"),
        F.max("at").alias("_last"),
    )
    before_all = col("at") <= col("_first")
    after_all = col("at") > col("_last")
    out_of_range = (
        lookup_join(probes, event_ranges, key, hot_keys, "inner")
        .filter(before_all | after_all)
        .withColumn("to_come", when(before_all, col("events")).otherwise(0))
        .withColumn("next_event", when(before_all, col("_first")))
    )

    def join_in_range_probes() -> DataFrame:
        nonzero_ranges = materialize(event_ranges.filter("_first < _last"))
        in_range_probes = lookup_join(
            probes, nonzero_ranges, key, hot_keys, "inner"
        ).filter(~before_all & ~after_all)
        return _forward_asof_join(
            in_range_probes, events.join(nonzero_ranges, key, "left_semi"), key
        )

    in_range = materialize_and_clean_up(probes.sparkSession, join_in_range_probes)
    return out_of_range.unionByName(in_range).drop("_first", "_last")


def _forward_asof_join(probes: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Find each probe's next event by sorting the union and joining on the prior event count."""
    event_counts = events.groupBy(key, "at").agg(count("*").alias("_weight"))
    combined = union_all([probes.withColumn("_weight", expr("0L")), event_counts])
    timeline = add_running_total(combined, "_weight", [key, "at", "_weight"])
    event_counts = timeline.filter("_weight > 0").select(
        *event_counts.columns, "running"
    )
    ranked_probes = timeline.filter("_weight = 0")

    end_offsets = event_counts.groupBy(key).agg(F.max("running").alias("_end"))
    next_events = lookup_join(
        event_counts, end_offsets, key, HotKeys(event_counts, key)
    ).selectExpr(
        "running - _weight AS running",
        "_end - running + _weight AS to_come",
        "at AS next_event",
    )
    joined = lookup_join(
        ranked_probes, next_events, "running", HotKeys(ranked_probes, "running")
    )
    return joined.select(*probes.columns, "to_come", "next_event")
