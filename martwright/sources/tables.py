"""Access to the source tables used as input by every job."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from martwright.operators.combine import union_all
from martwright.operators.skew import HotKeys
from martwright.sources.schemas import SOURCES, Source, require_source_names
from martwright.storage import files


class Sources:
    """The ten raw source tables, keyed by name and loaded lazily on first access."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, source_dir: str) -> Sources:
        """Create sources from the `<table>.parquet` files or directories in `source_dir`."""
        return cls(
            spark, lambda name: read_parquet_source(spark, source_dir, SOURCES[name])
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, dfs: Mapping[str, DataFrame]) -> Sources:
        """Create sources from DataFrames. Omitted tables default to empty."""
        return cls(
            spark, lambda name: empty_table(spark, SOURCES[name].schema)
        ).replace(**dfs)

    def table(self, name: str) -> DataFrame:
        """Return a source table by name. Also available as `sources[name]`."""
        if name not in self._tables:
            self._tables[name] = self._open_table(name)
        return self._tables[name]

    __getitem__ = table

    def replace(self, **dfs: DataFrame) -> Sources:
        """Return a copy with the given tables overridden."""
        require_source_names(dfs)
        return Sources(
            self.spark, lambda name: dfs[name] if name in dfs else self[name]
        )

    def hot_keys(self, name: str, column: str) -> HotKeys:
        """Return the hot keys of a source column, which is sampled at most once."""
        return self._hot_keys.setdefault((name, column), HotKeys(self[name], column))

    def rows_per_id(self, column: str, names: Sequence[str]) -> DataFrame:
        """Return each distinct value of `column` as `id`, with its row count per named source."""
        ids_df = union_all(
            self[name].selectExpr(f"{column} AS id", f"{index} AS seen_in")
            for index, name in enumerate(names)
        )
        count_exprs = [
            f"count_if(seen_in = {index}) AS {name}" for index, name in enumerate(names)
        ]
        return ids_df.groupBy("id").agg(*map(expr, count_exprs))


def read_parquet_source(
    spark: SparkSession, source_dir: str, source: Source
) -> DataFrame:
    """Read a source with its declared schema. A missing optional source is read as empty."""
    path = f"{source_dir}/{source.table}.parquet"
    if not source.required and not files.exists(spark, path):
        return empty_table(spark, source.schema)
    return spark.read.schema(source.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can tell is empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter("false")
