"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and materialized once with their position in the partition. One
aggregate per partition then gives each partition's offset. Materializing fixes the positions, so a
task retry cannot produce duplicate row numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    expr,
    get,
    lit,
    shiftright,
    split,
)

from martwright.operators.dedup import keep_first
from martwright.operators.sizing import is_small
from martwright.operators.skew import HotKeys, lookup_join
from martwright.storage.scratch import materialize

Ordering = Sequence[Column | str]

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_PARTITION_OFFSET_MASK = 2**33 - 1


def with_row_number(
    df: DataFrame, output_col: str, order_by: Ordering = ()
) -> DataFrame:
    """Prepend a row number column (1..N), ordered by `order_by` or arbitrarily if omitted."""
    positioned = _add_partition_positions(df, order_by)
    row_number = _global_row_number(positioned)
    return positioned.select(row_number.alias(output_col), *df.columns)


def deduplicate_with_row_number(
    df: DataFrame, output_col: str, key: str, line_col: str
) -> DataFrame:
    """Keep the row with the lowest integer `line_col` per `key` and prepend 1..N in line order.

    Deduplication uses only keys and line numbers. Retained lines are encoded as one 64-bit mask per
    64 lines, which gives each row its number, so full rows are shuffled at most once and never
    materialized.
    """
    block = shiftright(line_col, 6).alias("_block")
    offset = f"int({line_col} & 63)"
    mask = expr(f"bit_or(shiftleft(1L, {offset}))")
    uniqueness = df.groupBy(block).agg(
        bit_count(mask).eqNullSafe(count("*")).alias("unique")
    )
    # A duplicate or null line number cannot uniquely identify a row.
    if is_small(df) or not uniqueness.filter("NOT unique").isEmpty():
        return with_row_number(
            keep_first(df, key, order_by=line_col),
            output_col,
            [asc_nulls_last(line_col)],
        )

    first_lines = df.groupBy(key).agg(F.min(line_col).alias(line_col))
    blocks = first_lines.groupBy(block).agg(
        mask.alias("_kept"), bit_count(mask).alias("size")
    )
    blocks = add_running_total(blocks, "size", ["_block"])
    blocks = materialize(
        blocks.selectExpr("_block", "_kept", "running - size AS _earlier")
    )
    deduplicated = (
        df.select("*", block)
        .join(blocks, "_block")
        .filter(f"getbit(_kept, {offset}) = 1")
    )
    row_number = expr(f"_earlier + bit_count(shiftleft(_kept, 63 - {offset}))")
    return deduplicated.select(row_number.alias(output_col), key, *df.drop(key).columns)


def add_row_number_by_group_sizes(
    df: DataFrame, output_col: str, key: str, group_sizes: DataFrame
) -> DataFrame:
    """Prepend a row number column (1..N), using per-key sizes from `add_cumulative_sizes`.

    Keys must not be null or hot. Input partitioned by `key` is neither materialized nor shuffled.
    """
    offsets = group_sizes.select(key, (col("running") - col("size")).alias("_earlier"))
    # Unlike row_number, a running count needs no ordering, which avoids another sort.
    running_window = Window.partitionBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = col("_earlier") + count("*").over(running_window)
    return df.join(offsets, key).select(row_number.alias(output_col), *df.columns)


def add_row_number_per_group(
    df: DataFrame, output_col: str, group_col: str, order_by: Ordering
) -> DataFrame:
    """Add row numbers (1..N) per non-null `group_col` value, tolerating heavily skewed groups."""
    numbered = with_row_number(df, output_col, [group_col, *order_by])
    offsets = numbered.groupBy(group_col).agg((F.min(output_col) - 1).alias("_earlier"))
    numbered = lookup_join(numbered, offsets, group_col, HotKeys(numbered, group_col))
    return numbered.select(
        *df.columns, (col(output_col) - col("_earlier")).alias(output_col)
    )


def add_running_total(df: DataFrame, value_col: str, order_by: Ordering) -> DataFrame:
    """Add a 1-based `position`, an inclusive `running` sum and the grand `total` to each row.

    `value_col` must be a non-null integer or decimal column, so that its sums are exact.
    """
    positioned = _add_partition_positions(df, order_by)
    sum_type = positioned.select(F.sum(value_col)).dtypes[0][1]
    offsets = _collect_partition_offsets(positioned, F.sum(value_col))
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return positioned.select(
        *df.columns,
        _global_row_number(positioned).alias("position"),
        (
            _lookup_by_partition(offsets, sum_type)
            + F.sum(value_col).over(running_window)
        ).alias("running"),
        lit(str(offsets[-1])).cast(sum_type).alias("total"),
    )


def add_cumulative_sizes(groups: DataFrame) -> DataFrame:
    """Materialize `groups` and add the `running` sum of `size`, in an order that needs no shuffle.

    Equal-sized groups are contiguous within a partition, so each group's sum follows from its
    position in that run.
    """
    positioned = _add_partition_positions(
        groups.sortWithinPartitions("size"), ()
    ).withColumnRenamed("_range", "_part")
    run_keys = ["_part", "size"]
    runs = positioned.groupBy(*run_keys).agg(
        F.max("_place").alias("_last"), F.sum("size").alias("_sum")
    )
    runs = materialize(
        add_running_total(runs, "_sum", ()).select(*run_keys, "_last", "running")
    )
    running_total = expr("running - (_last - _place) * size")
    return positioned.join(runs, run_keys).select(
        *groups.columns, running_total.alias("running")
    )


def _add_partition_positions(df: DataFrame, order_by: Ordering) -> DataFrame:
    ordered = df.orderBy(*order_by) if order_by else df
    return materialize(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"(monotonically_increasing_id() & {_PARTITION_OFFSET_MASK}) + 1 AS _place",
        )
    )


def _global_row_number(positioned: DataFrame) -> Column:
    if is_small(positioned) and len(positioned.inputFiles()) <= 1:
        return col("_place")
    return _lookup_by_partition(
        _collect_partition_offsets(positioned, count("*")), "bigint"
    ) + col("_place")


def _collect_partition_offsets(
    positioned: DataFrame, agg_expr: Column
) -> list[int | Decimal]:
    """Sum `agg_expr` before each partition, then overall. Collects one row per partition."""
    partition_totals = dict(positioned.groupBy("_range").agg(agg_expr).collect())
    partition_ids = range(max(partition_totals, default=0) + 1)
    return list(
        accumulate(
            (partition_totals.get(index, 0) for index in partition_ids), initial=0
        )
    )


def _lookup_by_partition(values: Sequence[int | Decimal], data_type: str) -> Column:
    # A single string literal, constant-folded into an array, keeps the query plan small.
    values_array = split(lit(",".join(map(str, values))), ",")
    return get(values_array.cast(f"array<{data_type}>"), "_range")
