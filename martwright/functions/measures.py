"""Shared definitions of the business measures.

Each sales row represents `units` items sold, so averages weight an order by its item count whether
or not the items were pre-aggregated before the join. Lead rows use `units` in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

_NOISE_DIGITS = 9


def round_measure(value: Column) -> Column:
    """Round to two decimals, half away from zero, ignoring float error from summation order."""
    return F.round(F.round(value, _NOISE_DIGITS), 2)


def item_total_value() -> Column:
    """Return an item's price plus freight, treating nulls as 0."""
    return expr("coalesce(price, 0) + coalesce(freight_value, 0)")


def exact_revenue() -> Column:
    """Return total revenue as a decimal, for ranking and further aggregation."""
    return F.sum("item_total_value")


def revenue() -> Column:
    """Return total revenue as a double, for reporting."""
    return exact_revenue().cast("double")


def orders_count() -> Column:
    """Count distinct orders."""
    return count_distinct("order_id")


def mean_per_unit(column: str) -> Column:
    """Return the mean of `column` weighted by `units`, ignoring nulls."""
    return expr(f"sum({column} * units) / sum(if({column} IS NULL, NULL, units))")


def percent_of_sales(flag_col: str) -> Column:
    """Return the percentage of items sold whose 0/1 flag is 1, ignoring null flags."""
    return expr(
        f"100 * sum({flag_col} * units) / sum(if({flag_col} IS NULL, NULL, units))"
    )


def mean_amount(column: str) -> Column:
    """Return the per-unit mean of a monetary column of row totals, ignoring nulls."""
    return expr(f"double(sum({column})) / sum(if({column} IS NULL, NULL, units))")


def leads_count() -> Column:
    """Count leads, returning 0 if there are none."""
    return expr("coalesce(sum(units), 0)")


def converted_count() -> Column:
    """Count leads that converted to a won deal."""
    return expr("sum(is_converted * units)")


def conversion_percent() -> Column:
    """Return the lead conversion rate as a percentage, or null if there are no leads."""
    return 100 * converted_count() / F.sum("units")
