"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.sources.schemas import CSV_DROPS, LATE_ROWS, MONEY, SOURCES, TIMESTAMP
from martwright.sources.tables import Sources

Record = Mapping[str, object]

ALL_SOURCES = {**SOURCES, "csv_drops": CSV_DROPS, "late_rows": LATE_ROWS}

# Force large-table query plans on small inputs: no broadcasts, multiple partitions, salted hot keys.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table for a source. Records may omit columns and use ISO timestamp strings."""
    schema = ALL_SOURCES[name].schema

    def cast_value(column: str, value: object) -> object:
        if isinstance(value, str) and schema[column].dataType == TIMESTAMP:
            return datetime.fromisoformat(value)
        if value is not None and schema[column].dataType == MONEY:
            return Decimal(str(value))
        return value

    rows = [
        {column: cast_value(column, value) for column, value in row.items()}
        for row in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_source_df(
    spark: SparkSession, name: str, records: Iterable[Record]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, records), ALL_SOURCES[name].schema
    )


def make_sources(spark: SparkSession, **tables: Iterable[Record]) -> Sources:
    source_dfs = {
        name: make_source_df(spark, name, records) for name, records in tables.items()
    }
    return Sources.from_frames(spark, source_dfs)


def add_source_file(folder: Path, name: str, records: Iterable[Record]) -> None:
    """Write the records to a new Parquet file in the source table's directory."""
    table_dir = folder / f"{ALL_SOURCES[name].table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, records),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df: DataFrame) -> list[str]:
    """Return the DataFrame's physical plan as a list of lines."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().splitlines()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    for source in ALL_SOURCES.values():
        path = Path(folder) / f"{source.table}.parquet"
        if not path.exists():
            continue
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {source.table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = connect_duckdb(folder).sql(query)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types)), (actual.dtypes, types)
    assert_same_rows(actual, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: Sequence) -> tuple:
    non_numeric = [
        repr(value) for value in row if not isinstance(value, float | Decimal | int)
    ]
    numeric = [value for value in row if isinstance(value, float | Decimal | int)]
    return (
        non_numeric,
        [value is None for value in row],
        [round(float(value), 6) for value in numeric],
    )


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right
