"""Execution helpers that bound executor memory and disk usage for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.columns import unique_column_name
from martwright.operators.sizing import get_shuffle_partitions
from martwright.storage.scratch import materialize_and_clean_up, scratch_folder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays use roughly 30 times as much memory as the input text.
ARROW_BATCH_BYTES = 2 << 20

# Upstream shuffle files are no longer needed once a table has been written.
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_MAX_BUCKETS = 100_000

Batches = Iterator[pa.RecordBatch]


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory, delete its shuffle files and read it back."""
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate tables that it wrote."""
    with _checkpoint_conf(spark):
        return materialize_and_clean_up(spark, build_df)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like `materialize`, but bucket by `key` so that joins on it do not shuffle the result.

    Spark stores bucketing metadata in the catalog, so the table is briefly registered there.
    """
    spark = df.sparkSession
    table_name = f"martwright_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(min(get_shuffle_partitions(spark), _MAX_BUCKETS), key)
    with _checkpoint_conf(spark):
        writer.saveAsTable(table_name, "parquet", path=scratch_folder(spark, "buckets"))
    bucketed_df = spark.table(table_name).select("*")
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[list]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition through `func`, which yields lists of columns matching `schema`."""
    _limit_arrow_batches(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(columns, schema=schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], list],
    schema: pa.Schema,
) -> DataFrame:
    """Map each group to a list of columns matching `schema`. The caller must bound group sizes."""
    _limit_arrow_batches(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group.combine_chunks().to_batches()[0]), schema=schema)

    return df.groupBy(*keys).applyInArrow(process_group, from_arrow_schema(schema))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    init_task: Callable[[], Callable[[pa.Array], list]],
    schema: pa.Schema,
) -> DataFrame:
    """Add or replace the columns in `schema`, sending only `source` to the Python workers.

    `init_task` runs once per task and returns a function mapping a batch of values to the columns.
    """
    _limit_arrow_batches(df.sparkSession)

    @arrow_udf(from_arrow_schema(schema))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = init_task()
        for values in batches:
            yield pa.record_batch(compute(values), schema=schema).to_struct_array()

    struct_col = unique_column_name(df, "computed")
    fields = {name: col(struct_col)[name] for name in schema.names}
    return (
        df.withColumn(struct_col, compute_udf(source))
        .withColumns(fields)
        .drop(struct_col)
    )


def _limit_arrow_batches(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


@contextmanager
def _checkpoint_conf(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _CHECKPOINT_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _CHECKPOINT_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
