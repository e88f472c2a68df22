"""Date keys and durations for TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, format_string, lit

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def midnight(day: date) -> Column:
    """Return the start of `day` as a TIMESTAMP_NTZ literal."""
    return expr(f"timestamp_ntz'{day.isoformat()}'")


def in_year(ts_col: str, year: int) -> Column:
    """Check whether the timestamp is in `year`, using a range to allow predicate pushdown."""
    column = col(ts_col)
    return (column >= midnight(date(year, 1, 1))) & (
        column < midnight(date(year + 1, 1, 1))
    )


def date_key(ts_col: str) -> Column:
    """Convert a date or timestamp to an integer YYYYMMDD key."""
    return expr(f"year({ts_col}) * 10000 + month({ts_col}) * 100 + day({ts_col})")


def year_from_date_key(key_col: str) -> Column:
    """Extract the year from a YYYYMMDD key."""
    return expr(f"int({key_col} div 10000)")


def month_from_date_key(key_col: str) -> Column:
    """Extract the month (1 to 12) from a YYYYMMDD key."""
    return expr(f"int({key_col} div 100 % 100)")


def year_month(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as 'YYYY-MM'. Null parts become zeros, e.g. '0000-00'."""
    zero = lit(0)
    return format_string("%04d-%02d", coalesce(year, zero), coalesce(month, zero))


def month_number(ts_col: str) -> Column:
    """Return the number of calendar months since year 0, for month arithmetic."""
    return expr(f"year({ts_col}) * 12 + month({ts_col}) - 1")


def month_label(month_number_col: str) -> Column:
    """Format a `month_number` as 'YYYY-MM'."""
    return year_month(
        expr(f"{month_number_col} div 12"), expr(f"{month_number_col} % 12 + 1")
    )


def days_between(start_col: str, end_col: str) -> Column:
    """Return signed, fractional 24-hour days from `start_col` to `end_col`."""
    return _elapsed(start_col, end_col, SECONDS_PER_DAY)


def hours_between(start_col: str, end_col: str) -> Column:
    """Return signed, fractional hours from `start_col` to `end_col`."""
    return _elapsed(start_col, end_col, SECONDS_PER_HOUR)


def epoch_seconds(ts_col: str) -> Column:
    """Return exact seconds since the Unix epoch, so that timestamps can be averaged."""
    return expr(f"cast({ts_col} - timestamp_ntz'1970-01-01' AS decimal(20, 6))")


def after_flag(ts_col: str, deadline_col: str) -> Column:
    """Return 1 if the timestamp is strictly after the deadline, else 0; null if either is null."""
    return expr(f"int({ts_col} > {deadline_col})")


def _elapsed(start_col: str, end_col: str, unit_seconds: int) -> Column:
    # Avoid timestamp_diff: it applies the session time zone's DST rules even to TIMESTAMP_NTZ.
    return expr(
        f"double(cast({end_col} - {start_col} AS decimal(18, 6))) / {unit_seconds}"
    )
