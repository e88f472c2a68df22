"""Parser for CSV file drops stored in a table, with one whole file per row.

Exporters differ in column order, quoting and line endings, so each file is mapped by its own header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    get,
    lit,
    ltrim,
    octet_length,
    posexplode_outer,
    transform,
)

from martwright.sources.csv_syntax import split_fields, split_records, unquoted
from martwright.sources.fields import STRICT, cast_field
from martwright.sources.schemas import SOURCES

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_FILE_METADATA_COLUMNS = ("file_name", "received_at")
_LINES_PER_CHUNK = 1000


def read_drops(
    drops: DataFrame, source_name: str, large_file_bytes: int = 2**22
) -> DataFrame:
    """Parse a source's files into typed rows, with `file_name` and `received_at` columns first.

    Empty lines and extra columns are skipped. Missing fields, null markers and malformed values
    become null; all other text is preserved. Small files are parsed without a shuffle. Records from
    files over `large_file_bytes` are repartitioned first so they can be parsed in parallel.
    """
    schema = SOURCES[source_name].schema
    files = drops.filter(col("source_name") == source_name)
    is_large = octet_length("csv_text") > large_file_bytes
    chunk_id = expr(f"line_no div {_LINES_PER_CHUNK}")
    repartitioned = _extract_records(files.filter(is_large), schema.names).repartition(
        "file_name", chunk_id
    )
    records = _extract_records(files.filter(~is_large), schema.names).union(
        repartitioned
    )
    mapped_columns = [
        unquoted(expr(f"get(fields, places[{index}])")).alias(name)
        for index, name in enumerate(schema.names)
    ]
    return (
        records.withColumn("fields", split_fields("line"))
        .select(*_FILE_METADATA_COLUMNS, *mapped_columns)
        .select(
            *_FILE_METADATA_COLUMNS, *[cast_field(field, STRICT) for field in schema]
        )
    )


def _extract_records(files: DataFrame, columns: list[str]) -> DataFrame:
    """Return one `line` per record, with header indexes of `columns` in `places` (-1 if absent)."""
    text = ltrim("csv_text", lit(_BYTE_ORDER_MARK))
    header_indexes = array(*[array_position("header", name) - 1 for name in columns])
    return (
        files.withColumn("lines", split_records(text))
        .withColumn("header", transform(split_fields(get("lines", 0)), unquoted))
        .withColumn("places", header_indexes.cast("array<int>"))
        # With plain posexplode, Spark would split each file twice more to check that it has lines.
        .select(
            *_FILE_METADATA_COLUMNS,
            "places",
            posexplode_outer("lines").alias("line_no", "line"),
        )
        .filter("line_no > 0")
    )
