"""Per-column control totals for detecting data loss or corruption during a transfer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from martwright.operators.combine import union_all
from martwright.sources.schemas import SOURCES
from martwright.sources.tables import Sources


def compute_control_totals(sources: Sources) -> DataFrame:
    """Compute each column's row count, null count and type-specific total in one scan per table."""
    return union_all(
        sources[name]
        .agg(array(*map(_column_totals, source.schema)).alias("columns"))
        .select(lit(source.table).alias("table_name"), inline("columns"))
        for name, source in SOURCES.items()
    )


def _column_totals(field: StructField) -> Column:
    name = field.name
    char_count = total = min_time = max_time = "NULL"
    match field.dataType:
        case StringType():
            char_count = f"sum(length({name}))"
        case IntegralType():
            total = f"sum(cast({name} AS decimal(20, 0)))"
        case NumericType():
            total = f"sum({name})"
        case TimestampNTZType():
            min_time = f"min({name})"
            max_time = f"max({name})"
    return expr(f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            bigint({char_count}) AS text_chars,
            double({total}) AS number_sum,
            cast({min_time} AS timestamp_ntz) AS first_time,
            cast({max_time} AS timestamp_ntz) AS last_time
        )""")
