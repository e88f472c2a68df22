"""A Parquet table that supports overwrites, appends and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martwright.operators.combine import union_all
from martwright.operators.skew import HotKeys, lookup_join
from martwright.storage.commits import Commit, CommitLog, CommitKind


class MissingTableError(LookupError):
    """Raised when a required table has not been written yet."""


class StoredTable:
    """A merge-on-read table whose write cost scales with the changed rows, not the table size.

    Changes are written as separate commits and merged at read time. The table is compacted after
    `max_changes` such commits. Writes with a streaming `batch_id` are idempotent, so a replayed
    batch is applied only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        max_changes: int = 32,
        sorted_by: str | None = None,
        row_group_bytes: int = 128 << 20,
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = key
        self._max_changes = max_changes
        self._sorted_by = sorted_by
        self._row_group_bytes = row_group_bytes
        self._log = CommitLog(spark, path)
        self._schemas: dict[Commit, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._log.current())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been applied."""
        return any(batch_id < commit.batches for commit in self._log.current())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        commits = self._log.current()
        if not commits:
            raise MissingTableError(f"No table at {self._path}")
        schema = self._schema(commits[0])
        commit_dfs = {commit: self._scan(commit, schema) for commit in commits}
        snapshot_df = union_all(commit_dfs.values())
        upsert_dfs = [
            df for commit, df in commit_dfs.items() if commit.kind is CommitKind.UPSERT
        ]
        if upsert_dfs:
            key = self._required_key()
            latest_df = (
                union_all(upsert_dfs)
                .groupBy(key)
                .agg(F.max("_commit").alias("_latest"))
            )
            snapshot_df = lookup_join(
                snapshot_df, latest_df, key, HotKeys(snapshot_df, key)
            )
            snapshot_df = snapshot_df.filter("_latest IS NULL OR _commit >= _latest")
        return snapshot_df.select(*schema.names)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, CommitKind.REPLACE, batch_id)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` to the table."""
        self._write(rows, CommitKind.APPEND, batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `rows`, replacing all existing rows with a matching non-null key."""
        self._required_key()
        self._write(rows, CommitKind.UPSERT, batch_id)

    def compact(self) -> None:
        """Rewrite the table as a single commit so that reads are plain scans again."""
        self.replace(self.read())

    def _write(self, rows: DataFrame, kind: CommitKind, batch_id: int | None) -> None:
        if batch_id is not None and self.has_batch(batch_id):
            return
        prior_commits = [] if kind is CommitKind.REPLACE else self._log.current()
        if prior_commits:
            self._require_columns(rows, self._schema(prior_commits[0]))
        commit = self._log.begin(kind, batch_id)
        output_df = rows.orderBy(self._sorted_by) if self._sorted_by else rows
        writer = output_df.write.option("parquet.block.size", self._row_group_bytes)
        writer.parquet(self._log.folder(commit))
        self._log.publish(commit)
        if not prior_commits:
            self._schemas = {commit: rows.schema}
        elif len(prior_commits) >= self._max_changes:
            self.compact()

    def _schema(self, base_commit: Commit) -> StructType:
        if base_commit not in self._schemas:
            self._schemas = {
                base_commit: self._spark.read.parquet(
                    self._log.folder(base_commit)
                ).schema
            }
        return self._schemas[base_commit]

    def _scan(self, commit: Commit, schema: StructType) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(self._log.folder(commit))
        return df.withColumn("_commit", lit(commit.number))

    def _require_columns(self, rows: DataFrame, schema: StructType) -> None:
        expected_dtypes = {
            field.name: field.dataType.simpleString() for field in schema
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self._path} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )

    def _required_key(self) -> str:
        if self._key is None:
            raise ValueError(
                f"The table at {self._path} takes upserts; open it with its key"
            )
        return self._key
