"""Utilities for reading sources as streams and writing streams to stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.skew import salt_seed_expr
from martwright.session import is_local
from martwright.sources.schemas import SOURCES
from martwright.storage import files
from martwright.storage.scratch import scratch_scope
from martwright.storage.table import StoredTable

MAX_BATCH_BYTES = 8 * 2**30
# The salt is part of the state store key, so this must not change during a table's lifetime.
DEDUPLICATION_SALTS = 1024

# State is never evicted, so it must be kept on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_source_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a source's Parquet files as they arrive at `<source_dir>/<table>.parquet`.

    Any backlog is processed in micro-batches of about `max_batch_bytes`.
    """
    source = SOURCES[name]
    reader = spark.readStream.schema(source.schema).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(f"{source_dir}/{{{source.table}.parquet}}")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication has no partial aggregation, so rows are first deduplicated per salt.
    This limits skew: no second-stage task receives more copies of a row than there are salts.
    """
    salted_df = df.withColumn(
        "_salt", pmod(salt_seed_expr(df), lit(DEDUPLICATION_SALTS))
    )
    return salted_df.dropDuplicates().drop("_salt").dropDuplicates()


@dataclass(frozen=True)
class LiveTable:
    """A stream and its sink table, with the checkpoint and table data stored under `path`.

    `apply` writes one micro-batch to the table with its batch ID. The table skips IDs it has
    already committed, so a batch that Spark replays after a restart is applied exactly once.
    """

    stream: DataFrame
    output_mode: str
    apply: Callable[[StoredTable, DataFrame, int], None]
    path: str
    key: str | None = None

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch, or raise `MissingTableError` if none."""
        return self._table().read()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that processes new data every `interval` until stopped."""
        return self._start(processingTime=interval)

    def _table(self) -> StoredTable:
        return StoredTable(self.stream.sparkSession, f"{self.path}/table", self.key)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        spark = self.stream.sparkSession
        table = self._table()
        checkpoint_dir = f"{self.path}/checkpoint"
        # A new checkpoint would restart batch IDs at 0, and the table would skip those batches.
        if table.exists() and not files.exists(spark, checkpoint_dir):
            raise RuntimeError(
                f"{checkpoint_dir} is lost; start again under a new path"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Stateful operators commit their state only when the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                with scratch_scope():
                    self.apply(table, batch_df, batch_id)

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
        with _use_state_store_defaults(spark):
            return writer.start()


def add_to_totals(
    table: StoredTable, deltas_df: DataFrame, group_by: list[str], batch_id: int
) -> None:
    """Add a batch's deltas to a table of running totals with one row per `group_by` key."""
    combined_df = deltas_df.unionByName(table.read()) if table.exists() else deltas_df
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas_df.columns if name not in group_by
    ]
    table.replace(combined_df.groupBy(*group_by).agg(*sum_exprs), batch_id)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and each one opens its own state stores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
