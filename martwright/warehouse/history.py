"""Source history stored with a warehouse so late-arriving rows can be joined to earlier rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, map_from_arrays
from pyspark.sql.types import StructField, StructType

from martwright.operators.combine import run_concurrently, union_all
from martwright.operators.ranking import with_row_number
from martwright.sources.schemas import LATE_ROWS, LINE_NO, LONG, SOURCES
from martwright.sources.tables import Sources, empty_table
from martwright.storage import files
from martwright.storage.table import MissingTableError
from martwright.warehouse.store import COMPRESSION, Warehouse

# A late row's original `line_no`; the row is assigned a new one within its source.
ARRIVAL = "arrival"

_MERGED_SCHEMA = StructType([*LATE_ROWS.schema, StructField(ARRIVAL, LONG)])


def keep_sources(draft: Warehouse, sources: Sources) -> None:
    """Write a snapshot of the sources to the draft warehouse of an in-progress load."""

    def write_source(name: str) -> None:
        path = f"{_loaded_sources_path(draft)}/{SOURCES[name].table}.parquet"
        sources[name].write.parquet(path, compression=COMPRESSION)

    run_concurrently(
        draft.spark, {name: partial(write_source, name) for name in SOURCES}
    )


def read_source_history(warehouse: Warehouse) -> Sources:
    """Return the source rows from the full load, followed by all rows merged since."""
    if not files.exists(warehouse.spark, _loaded_sources_path(warehouse)):
        raise MissingTableError(
            f"No warehouse that keeps its sources at {warehouse.folder}"
        )
    loaded = Sources.from_parquet(warehouse.spark, _loaded_sources_path(warehouse))
    merged = _split_by_source(_read_merged_rows(warehouse.spark, warehouse.merges))
    return Sources(
        warehouse.spark, lambda name: loaded[name].union(merged[name].drop(ARRIVAL))
    )


def append_new_rows(
    batch: DataFrame, warehouse: Warehouse, folder: str
) -> Sources | None:
    """Write rows that have not been merged yet to `folder`, continuing each source's line numbers.

    Returns the new rows with their `ARRIVAL` column, or None if there are none.
    """
    merged_df = _read_merged_rows(warehouse.spark, warehouse.merges)
    new_df = (
        batch.to(LATE_ROWS.schema)
        .filter(col("source_name").isin([source.table for source in SOURCES.values()]))
        .withColumnRenamed(LINE_NO, ARRIVAL)
        .join(merged_df, ARRIVAL, "left_anti")
    )
    numbered = with_row_number(new_df, "place", ["source_name", ARRIVAL])
    start_rows = dict(numbered.groupBy("source_name").agg(F.min("place")).collect())
    if not start_rows:
        return None

    max_line_nos = _get_max_line_numbers(read_source_history(warehouse))
    offsets = [
        lit(max_line_nos.get(name, 0) + 1 - start) for name, start in start_rows.items()
    ]
    offset = map_from_arrays(lit(list(start_rows)), array(*offsets))[col("source_name")]
    output_df = numbered.withColumn(LINE_NO, col("place") + offset).select(
        *_MERGED_SCHEMA.names
    )
    output_df.write.parquet(f"{folder}/{LATE_ROWS.table}")
    return _split_by_source(_read_merged_rows(warehouse.spark, [folder]))


def _loaded_sources_path(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/sources"


def _read_merged_rows(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    paths = [f"{folder}/{LATE_ROWS.table}" for folder in folders]
    return (
        spark.read.schema(_MERGED_SCHEMA).parquet(*paths)
        if paths
        else empty_table(spark, _MERGED_SCHEMA)
    )


def _split_by_source(df: DataFrame) -> Sources:
    def select_source_rows(name: str) -> DataFrame:
        source = SOURCES[name]
        return df.filter(df.source_name == source.table).select(
            *source.schema.names, ARRIVAL
        )

    return Sources(df.sparkSession, select_source_rows)


def _get_max_line_numbers(sources: Sources) -> dict[str, int]:
    line_numbers = union_all(
        sources[name].select(lit(source.table).alias("table"), LINE_NO)
        for name, source in SOURCES.items()
        if LINE_NO in source.schema.names
    )
    return dict(line_numbers.groupBy("table").agg(F.max(LINE_NO)).collect())
