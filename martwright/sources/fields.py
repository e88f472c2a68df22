"""Type casting for CSV fields. Invalid values become null, and records are never dropped."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

# Strings that exporters write for null values. Matched exactly, whether or not they are quoted.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class ParsePatterns:
    """Regex patterns that timestamps and integers must match to be parsed."""

    time: str
    integer: str


_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

# Accepts timestamps such as 2025-01-07 or 2025-01-07 09:30:00, and plain integers.
STRICT = ParsePatterns(_DATE_PATTERN + r"( \d{2}:\d{2}:\d{2})?", r"[+-]?\d+")

# Also accepts surrounding spaces, other ISO timestamp formats, and integers such as 5.0, which
# exporters write for columns that contain nulls.
LENIENT = ParsePatterns(
    " *" + _DATE_PATTERN + r"([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)? *",
    r" *[+-]?\d+(\.0*)? *",
)


def cast_field(field: StructField, patterns: ParsePatterns) -> Column:
    """Cast the string column named `field.name` to the field's data type."""
    column = f"`{field.name}`"
    data_type = field.dataType.simpleString()
    cast_expr = f"try_cast({column} AS {data_type})"
    match field.dataType:
        case StringType():
            is_valid = f"{column} NOT IN ({', '.join(map(repr, NULL_MARKERS))})"
        case TimestampNTZType():
            is_valid = rf"{column} RLIKE r'\A{patterns.time}\z'"
        case IntegralType():
            is_valid = rf"{column} RLIKE r'\A{patterns.integer}\z'"
            cast_expr = f"try_cast(substring_index({column}, '.', 1) AS {data_type})"
        case DoubleType():
            is_valid = f"NOT isnan({cast_expr})"
        case _:
            is_valid = "true"
    return expr(f"CASE WHEN {is_valid} THEN {cast_expr} END AS {column}")
