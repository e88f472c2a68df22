"""Orphan and duplicate ID checks. Matching is null-safe: null is treated like any other ID.

All checks on an ID column share one aggregation of row counts per ID and source. This needs one
shuffle of pre-aggregated rows and no join, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline

from martwright.operators.combine import run_concurrently, union_all
from martwright.operators.skew import HotKeys, lookup_join
from martwright.quality.findings import Check, evaluate_checks
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.storage.table import StoredTable


@dataclass(frozen=True)
class IdCheck:
    """A check for `source` IDs missing from `partner`, or for duplicates if `partner` is unset."""

    name: str
    id_column: str
    source: str
    partner: str | None = None

    @property
    def area(self) -> str:
        return "relationships" if self.partner else "duplicates"

    @property
    def offending_rows(self) -> str:
        """SQL expression for an ID's failing row count, given its row count in each source."""
        if self.partner:
            return f"if({self.partner} = 0, {self.source}, 0)"
        return f"greatest({self.source} - 1, 0)"


# These names appear as `check_name` in the quality table.
ORPHAN_CHECKS = (
    IdCheck("orders_without_items", "order_id", "orders", "order_items"),
    IdCheck("orders_without_payments", "order_id", "orders", "payments"),
    IdCheck("orders_without_reviews", "order_id", "orders", "reviews"),
    IdCheck("items_without_order", "order_id", "order_items", "orders"),
    IdCheck("deals_without_mql", "mql_id", "closed_deals", "mql"),
    IdCheck(
        "closed_deal_sellers_not_in_marketplace_sellers",
        "seller_id",
        "closed_deals",
        "sellers",
    ),
)
DUPLICATE_CHECKS = (
    IdCheck("duplicated_order_ids", "order_id", "orders"),
    IdCheck("duplicated_customer_ids", "customer_id", "customers"),
    IdCheck("duplicated_seller_ids", "seller_id", "sellers"),
    IdCheck("duplicated_mql_ids", "mql_id", "mql"),
)
ID_CHECKS = ORPHAN_CHECKS + DUPLICATE_CHECKS


def count_violations(
    sources: Sources, checks: Sequence[IdCheck] = ID_CHECKS, **id_counts: DataFrame
) -> DataFrame:
    """Return `area`, `check_name` and the failing row count as `value`, including zero counts.

    `id_counts` holds any precomputed `rows_per_id` results, keyed by ID column.
    """
    aggregate_checks = [
        Check(
            check.area,
            check.name,
            check.id_column,
            f"coalesce(sum({check.offending_rows}), 0)",
        )
        for check in checks
    ]
    for column, group in _group_by_id_column(checks).items():
        if column not in id_counts:
            id_counts[column] = _count_ids_by_source(sources, column, group)
    return evaluate_checks(aggregate_checks, id_counts.get)


def find_violating_ids(
    sources: Sources, checks: Sequence[IdCheck] = ID_CHECKS
) -> DataFrame:
    """Return the failing row count per `check_name` and `offending_id`."""

    def build_result_struct(check: IdCheck) -> Column:
        return expr(
            f"struct('{check.name}' AS check_name, {check.offending_rows} AS row_count)"
        )

    results_df = union_all(
        _count_ids_by_source(sources, column, group).select(
            "id", inline(array(*map(build_result_struct, group)))
        )
        for column, group in _group_by_id_column(checks).items()
    )
    return results_df.filter("row_count > 0").selectExpr(
        "check_name", "id offending_id", "row_count"
    )


def quarantine(sources: Sources, path: str) -> DataFrame:
    """Copy rows with violating IDs to one table per source under `path`, and return the IDs.

    Each row is tagged with its `check_name`. All rows with a duplicate ID are quarantined, since
    resolving the duplicates means choosing which one to keep.
    """
    violations_df = materialize(find_violating_ids(sources))

    def quarantine_source(source: str) -> None:
        checks = [check for check in ID_CHECKS if check.source == source]
        quarantined_df = union_all(
            _rows_of(
                sources[source], column, violations_df, [check.name for check in group]
            )
            for column, group in _group_by_id_column(checks).items()
        )
        StoredTable(sources.spark, f"{path}/{source}").replace(quarantined_df)

    steps = {
        check.source: partial(quarantine_source, check.source) for check in ID_CHECKS
    }
    run_concurrently(sources.spark, steps)
    return violations_df


def _rows_of(
    source_df: DataFrame, column: str, violations_df: DataFrame, check_names: list[str]
) -> DataFrame:
    lookup_df = violations_df.filter(col("check_name").isin(check_names))
    lookup_df = lookup_df.select(
        "check_name", _null_safe_key("offending_id").alias("_id")
    )
    keyed_df = source_df.withColumn("_id", _null_safe_key(column))
    matched_df = lookup_join(
        keyed_df, lookup_df, "_id", HotKeys(keyed_df, "_id"), "inner"
    )
    return matched_df.select("check_name", *source_df.columns)


def _null_safe_key(column: str) -> Column:
    """Encode an ID as a null-safe join key, so that null matches only null."""
    return expr(f"coalesce('=' || {column}, '')")


def _group_by_id_column(checks: Sequence[IdCheck]) -> dict[str, list[IdCheck]]:
    groups: dict[str, list[IdCheck]] = {}
    for check in checks:
        groups.setdefault(check.id_column, []).append(check)
    return groups


def _count_ids_by_source(
    sources: Sources, column: str, checks: Sequence[IdCheck]
) -> DataFrame:
    """Return one row per `id`, with its row count in each source that the checks reference."""
    source_names = sorted(
        {name for check in checks for name in (check.source, check.partner) if name}
    )
    return sources.rows_per_id(column, source_names)
