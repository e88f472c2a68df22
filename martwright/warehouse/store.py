"""Warehouse storage: one folder of Parquet tables per full load and per subsequent merge."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from martwright.functions.times import year_from_date_key
from martwright.operators.membership import filter_by_ids
from martwright.storage import files
from martwright.storage.commits import CommitLog
from martwright.storage.table import MissingTableError
from martwright.warehouse.schemas import (
    ORDER_FACT,
    QUALITY_TABLE,
    TABLES,
    column_names,
    ddl,
)

# Snappy, Spark's default, barely compresses ids and keys, which make up most of a warehouse.
COMPRESSION = "zstd"

_YEAR_COLUMN = "purchase_year"


class Warehouse:
    """A snapshot of one full load plus any merges, unaffected by later loads and merges.

    A merge folder contains the full quality table and the upserted rows of the other tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, merges: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.merges = tuple(merges)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Warehouse:
        """Open the latest committed snapshot at `path`, or a warehouse with no tables if none."""
        log = CommitLog(spark, path)
        load_folder, *merge_folders = [
            log.folder(commit) for commit in log.current()
        ] or [path]
        return cls(spark, load_folder, merge_folders)

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in storage."""
        return name in TABLES and files.exists(self.spark, f"{self.folder}/{name}")

    def require(self, names: Iterable[str]) -> None:
        """Raise `MissingTableError` listing any of the given tables that do not exist."""
        if missing := [name for name in names if not self.has_table(name)]:
            raise MissingTableError(
                f"The warehouse at {self.folder} has no {', '.join(missing)}"
            )

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self._scan(name).select(*column_names(name))

    def order_fact(self, year: int | None = None) -> DataFrame:
        """Read the order fact table, pruning partitions to one purchase year if given."""
        df = self._scan(ORDER_FACT)
        return (df if year is None else df.filter(col(_YEAR_COLUMN) == year)).drop(
            _YEAR_COLUMN
        )

    def last_changes(self, name: str) -> DataFrame:
        """Read the rows written to a table by the latest merge."""
        return self._written_by(self.merges[-1:], name)

    def write(self, name: str, df: DataFrame) -> None:
        """Write a table for the current load or merge. Loads partition the order fact by year."""
        df = df.select(*column_names(name))
        if name == ORDER_FACT and not self.merges:
            writer = df.withColumn(
                _YEAR_COLUMN, year_from_date_key("purchase_date_key")
            ).write.partitionBy(_YEAR_COLUMN)
        else:
            writer = df.write
        folder = self.merges[-1] if self.merges else self.folder
        writer.parquet(f"{folder}/{name}", compression=COMPRESSION)

    def _scan(self, name: str) -> DataFrame:
        self.require([name])
        schema = f"{ddl(name)}, {_YEAR_COLUMN} int" if name == ORDER_FACT else ddl(name)
        base_df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        if not self.merges:
            return base_df
        if name == QUALITY_TABLE:
            return self.last_changes(name)

        changes_df = self._written_by(self.merges, name)
        key = column_names(name)[0]
        # Merge folders sort in write order, so the greatest file path holds the latest version.
        latest_row = max_by(struct(*changes_df.columns), "_metadata.file_path").alias(
            "row"
        )
        upserts_df = changes_df.groupBy(key).agg(latest_row).select("row.*")
        if name == ORDER_FACT:
            upserts_df = upserts_df.withColumn(
                _YEAR_COLUMN, year_from_date_key("purchase_date_key")
            )
        return filter_by_ids(base_df, changes_df.select(key), "left_anti").unionByName(
            upserts_df
        )

    def _written_by(self, merges: Sequence[str], name: str) -> DataFrame:
        return self.spark.read.schema(ddl(name)).parquet(
            *(f"{merge}/{name}" for merge in merges)
        )
