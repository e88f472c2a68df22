"""Skew-aware joins and group totals that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle.
Most joins here are against a per-key aggregate, so hot keys are detected by sampling and salted.
Without hot keys the plan is a plain join whose partitioning is reused downstream. Sampling affects
only partitioning, never the result.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from martwright.operators.combine import union_all
from martwright.operators.sizing import (
    is_small,
    is_parquet_scan,
    get_shuffle_partitions,
)
from martwright.storage.scratch import materialize

# A key is hot when its rows exceed this fraction of an average shuffle task.
HOT_KEY_TASK_FRACTION = 0.5
SAMPLED_ROWS_PER_TASK = 200
MIN_SAMPLE_OCCURRENCES = 5
SALTS_PER_TASK = 4
MIN_HOT_PAIRS = 1000

SALT_SEED_COLUMN = "_row_mark"


def with_salt_seed(df: DataFrame) -> DataFrame:
    """Add the salt seed column. Call this before the first join in a chain.

    The optimiser prunes the column if no salting is needed.
    """
    return df.withColumn(SALT_SEED_COLUMN, salt_seed_expr(df))


def salt_seed_expr(df: DataFrame) -> Column:
    """Return a per-row salt seed that is deterministic across task retries.

    The seed hashes the file name and row index, which also distinguishes adjacent duplicates.
    Without that metadata, it hashes the partition ID and the non-floating-point columns.
    """
    if SALT_SEED_COLUMN in df.columns:
        return coalesce(SALT_SEED_COLUMN, lit(0))
    if is_parquet_scan(df):
        return F.hash("_metadata.file_name", "_metadata.row_index")
    non_float_cols = [
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return F.hash(spark_partition_id(), *non_float_cols)


class HotKeys:
    """Lazily detects keys that are too frequent for a single task.

    `df` should be cheap to scan. Its hot keys can be reused after filtering or adding columns.
    """

    def __init__(self, df: DataFrame, key: Column | str) -> None:
        self._table = df
        self._key = key
        self._pairs: dict[HotKeys, HotJoinKeys] = {}

    @cached_property
    def possible(self) -> bool:
        """Whether skew can matter. False if the whole table fits in a single task."""
        return not is_small(self._table)

    @cached_property
    def loads(self) -> dict[object, float]:
        """Each hot key's size as a multiple of an average task. At most two keys per task."""
        row_count = self._table.count() if self.possible else 0
        if not row_count:
            return {}
        num_tasks = get_shuffle_partitions(self._table.sparkSession)
        samples_per_task = min(SAMPLED_ROWS_PER_TASK, row_count / num_tasks)
        sample = self._table.sample(
            min(samples_per_task * num_tasks / row_count, 1.0), seed=0
        )
        threshold = max(
            HOT_KEY_TASK_FRACTION * samples_per_task, MIN_SAMPLE_OCCURRENCES
        )
        hot_key_counts = (
            sample.groupBy(self._key).count().filter(col("count") > threshold)
        )
        return {
            key: count / samples_per_task for key, count in hot_key_counts.collect()
        }

    def holds(self, key: str) -> Column:
        """Return a predicate that matches rows whose `key` is hot."""
        return _null_safe_isin(key, self.loads)

    def parts(self, key: str) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if it is not hot."""
        num_buckets = math.ceil(SALTS_PER_TASK * max(self.loads.values(), default=1))
        return when(self.holds(key), num_buckets).otherwise(1)

    def paired_with(
        self, right: HotKeys, key_counts: DataFrame | None = None
    ) -> HotJoinKeys:
        """Return the hot keys for a join with `right`, cached so they are counted at most once.

        Pass `key_counts` (key, left row count, right row count) to skip the per-key count.
        """
        keys = (side._table.select(side._key) for side in (self, right))
        return self._pairs.setdefault(right, HotJoinKeys(*keys, key_counts))


class HotJoinKeys:
    """Lazily detects keys whose join output (left rows times right rows) is too large for one task.

    Sampling and file sizes miss this fan-out, since a few thousand duplicates on each side produce
    millions of rows. The keys on both sides are therefore counted exactly.
    """

    def __init__(
        self,
        left_keys: DataFrame,
        right_keys: DataFrame,
        key_counts: DataFrame | None = None,
    ) -> None:
        self._counts = key_counts
        self._keys = union_all(
            keys.toDF("key").withColumn("is_left", lit(is_left))
            for keys, is_left in ((left_keys, True), (right_keys, False))
        )

    @cached_property
    def loads(self) -> dict[object, tuple[int, int]]:
        """Each hot key's (left, right) salt bucket counts. At most two keys per task."""
        num_tasks = get_shuffle_partitions(self._keys.sparkSession)
        key_counts = self._counts
        if key_counts is None:
            is_left = col("is_left")
            key_counts = self._keys.groupBy("key").agg(
                count_if(is_left), count_if(~is_left)
            )
        candidates = (
            key_counts.toDF("key", "lefts", "rights")
            .dropna()
            .withColumn("pairs", expr("double(lefts) * rights"))
            .filter(col("pairs") > MIN_HOT_PAIRS)
            .orderBy(desc("pairs"))
            .limit(2 * num_tasks)
            .collect()
        )
        if not candidates:
            return {}
        row_count = self._keys.count()
        hot_key_counts = [
            row
            for row in candidates
            if row.pairs > HOT_KEY_TASK_FRACTION * row_count / num_tasks
        ]
        rows_per_task = (
            row_count + sum(row.pairs for row in hot_key_counts)
        ) / num_tasks
        buckets_by_key = {}
        for key, left_count, right_count, pair_count in hot_key_counts:
            num_buckets = math.ceil(SALTS_PER_TASK * pair_count / rows_per_task)
            left_buckets = min(
                max(round(math.sqrt(num_buckets * left_count / right_count)), 1),
                num_buckets,
            )
            buckets_by_key[key] = left_buckets, math.ceil(num_buckets / left_buckets)
        return buckets_by_key

    def holds(self, key: str) -> Column:
        """Return a predicate that matches rows whose `key` is hot."""
        return _null_safe_isin(key, self.loads)

    def parts(self, key: str, side: int, default: Column) -> Column:
        """Return the left (0) or right (1) salt bucket count for a hot key, else `default`."""
        if not self.loads:
            return default
        bucket_counts = [counts[side] for counts in self.loads.values()]
        buckets_by_key = map_from_arrays(lit(list(self.loads)), lit(bucket_counts))
        return when(self.holds(key), buckets_by_key[col(key)]).otherwise(default)


@dataclass(frozen=True)
class AggregationSpec:
    """An aggregation of `rows`, grouped by the join key and `by`.

    `figures` holds the aggregate expressions and `hot` holds the hot keys of `rows`.
    """

    rows: DataFrame
    hot: HotKeys
    by: list[Column | str]
    figures: list[Column]

    def per(self, key: str, gather_first: bool = False) -> DataFrame:
        """Aggregate the rows. With `gather_first`, the result stays partitioned by `key` alone."""
        df = self.rows
        if gather_first:
            # Spark would coalesce partitions by size, ignoring downstream aggregations and sorts.
            partition_args = (
                [get_shuffle_partitions(df.sparkSession)] if self.hot.possible else []
            )
            df = df.repartition(*partition_args, key)
        return df.groupBy(key, *self.by).agg(*self.figures)


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: HotKeys, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, salting its `hot_keys` if needed.

    `how` is 'left', 'inner', 'left_semi' or 'left_anti'. Null keys never match.
    """
    if not hot_keys.possible or is_small(lookup) or not hot_keys.loads:
        return df.join(lookup, key, how)
    salted = df.withColumn("_salt", pmod(salt_seed_expr(df), hot_keys.parts(key)))
    replicated = lookup.withColumn("_salt", _explode_salts(hot_keys.parts(key)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-aware many-to-many join. `how` is 'inner' or 'left'.

    If `left` has a salt seed column, so does the result.
    """
    hot_join_keys = left_hot_keys.paired_with(right_hot_keys)
    if how == "left" and (hot_join_keys.loads or right_hot_keys.loads):
        unmatched = lookup_join(
            left, right.select(key).distinct(), key, left_hot_keys, "left_anti"
        )
        return union_all(
            [skew_join(left, right, key, left_hot_keys, right_hot_keys), unmatched]
        )

    seeded_left = with_salt_seed(left)
    right = with_salt_seed(right).withColumnRenamed(SALT_SEED_COLUMN, "_right_mark")
    if hot_join_keys.loads or right_hot_keys.loads:
        # A key that is hot on one side needs salting even if it has no matches.
        left_buckets, right_buckets = (
            hot_join_keys.parts(key, side, hot_keys.parts(key))
            for side, hot_keys in enumerate((left_hot_keys, right_hot_keys))
        )
        joined = _salted_join(seeded_left, right, key, left_buckets, right_buckets)
    else:
        joined = lookup_join(seeded_left, right, key, left_hot_keys, how)
    joined = joined.withColumn(
        SALT_SEED_COLUMN, F.hash(SALT_SEED_COLUMN, "_right_mark")
    ).drop("_right_mark")
    return joined if SALT_SEED_COLUMN in left.columns else joined.drop(SALT_SEED_COLUMN)


def aggregate_and_join(
    left: AggregationSpec, right: AggregationSpec, key: str, how: str = "inner"
) -> DataFrame:
    """Aggregate each side before joining, to avoid fan-out from duplicate rows.

    Without hot keys, the aggregation and the join share one shuffle per side.
    """
    if not (left.hot.loads or right.hot.loads):
        return left.per(key, gather_first=True).join(
            right.per(key, gather_first=True), key, how
        )
    aggregates = [materialize(side.per(key)) for side in (left, right)]
    return skew_join(
        *aggregates, key, *(HotKeys(side, key) for side in aggregates), how
    )


def with_group_total(
    df: DataFrame,
    key: str,
    value_col: Column | str,
    output_col: str,
    *hot_key_sets: HotKeys | HotJoinKeys,
    subtotals: DataFrame | None = None,
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over all rows with the same non-null key.

    A window does this in one pass, but processes each group in a single task. Hot keys are
    therefore salted for the window and get their totals from a separate aggregation. That
    aggregation reads `subtotals`, a cheaper DataFrame with the same sums, if provided.
    """
    predicates = [hot_keys.holds(key) for hot_keys in hot_key_sets if hot_keys.loads]
    if not predicates:
        return df.withColumn(output_col, F.sum(value_col).over(Window.partitionBy(key)))
    is_hot = reduce(operator.or_, predicates)
    hot_rows = (df if subtotals is None else subtotals).filter(is_hot)
    # Safe to broadcast: at most a few hot keys per shuffle task, regardless of table size.
    hot_totals = broadcast(hot_rows.groupBy(key).agg(F.sum(value_col).alias("_total")))
    salted = df.withColumn("_salt", when(is_hot, salt_seed_expr(df)))
    total = coalesce("_total", F.sum(value_col).over(Window.partitionBy(key, "_salt")))
    return salted.join(hot_totals, key, "left").select(
        *df.columns, total.alias(output_col)
    )


def _null_safe_isin(key: str, values: Collection[object]) -> Column:
    in_values = col(key).isin([value for value in values if value is not None])
    return in_values | isnull(key) if None in values else in_values


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0), num_buckets - 1))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_buckets: Column,
    right_buckets: Column,
) -> DataFrame:
    """Salt both sides and join every left bucket of a key to every right bucket."""
    join_keys = [key, "_left_part", "_right_part"]
    left = left.withColumn("_left_part", pmod(SALT_SEED_COLUMN, left_buckets))
    right = right.withColumn("_right_part", pmod("_right_mark", right_buckets))
    # Repartition explicitly: Spark would broadcast or coalesce small inputs despite a high fan-out.
    left, right = (
        side.dropna(subset=key).repartition(
            get_shuffle_partitions(side.sparkSession), *join_keys
        )
        for side in (
            left.withColumn("_right_part", _explode_salts(right_buckets)),
            right.withColumn("_left_part", _explode_salts(left_buckets)),
        )
    )
    return left.join(right, join_keys).drop(*join_keys[1:])
