"""Evaluate checks into result rows of `area`, `check_name` and `value`."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.operators.combine import union_all


@dataclass(frozen=True)
class Check:
    """A data quality metric for one table, defined as a SQL aggregate expression."""

    area: str
    name: str
    table: str
    figure: str = "count(*)"


def evaluate_checks(
    checks: Iterable[Check],
    read_table: Callable[[str], DataFrame],
    value_type: str = "bigint",
) -> DataFrame:
    """Return one result row per check. Checks on the same table share a single scan."""
    exprs_by_table = defaultdict(list)
    for check in checks:
        exprs_by_table[check.table].append(
            f"struct('{check.area}' AS area, '{check.name}' AS check_name,"
            f" cast({check.figure} AS {value_type}) AS value)"
        )
    return union_all(
        read_table(table).selectExpr(f"inline(array({', '.join(exprs)}))")
        for table, exprs in exprs_by_table.items()
    )
