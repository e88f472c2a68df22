"""Merge late-arriving rows from any source into all tables of a stored warehouse."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, isnull

from martwright.functions.labels import UNKNOWN
from martwright.operators.combine import run_concurrently, union_all
from martwright.operators.membership import filter_by_ids
from martwright.quality.checks import run_source_checks, source_notes
from martwright.quality.findings import Check, evaluate_checks
from martwright.sources.schemas import LATE_ROWS, LINE_NO
from martwright.sources.tables import Sources
from martwright.storage.commits import CommitLog, CommitKind
from martwright.storage.scratch import materialize, scratch_scope
from martwright.warehouse import catalog, dimension_changes, fact_changes, history
from martwright.warehouse.dimensions import DIMENSIONS
from martwright.warehouse.history import ARRIVAL
from martwright.warehouse.schemas import (
    LEAD_FACT,
    ORDER_FACT,
    QUALITY_TABLE,
    TABLES,
    column_names,
)
from martwright.warehouse.store import Warehouse

# Maps each id column to the sources that are joined or compared on it.
_SOURCES_BY_ID = {
    "order_id": ("orders", "order_items", "payments", "reviews"),
    "customer_id": ("customers",),
    "mql_id": ("mql", "closed_deals"),
    "seller_id": ("sellers", "closed_deals"),
}
# Maps each late-arriving dimension of the order fact to the source that references its members.
_LATE_DIMENSION_REFERENCES = {
    "dim_customer": "orders",
    "dim_seller": "order_items",
    "dim_product": "order_items",
}


@scratch_scope()
def merge_late_rows(path: str, batch: DataFrame) -> Warehouse:
    """Merge `batch` into the warehouse at `path`, loaded with `mergeable`, and refresh its views.

    `batch` must have the `LATE_ROWS` columns. The result matches a full load of all rows so far,
    except that existing surrogate keys are preserved and new rows get the next ones. Rows from
    unknown sources are ignored, as are rows whose `line_no` was already merged, so batches may be
    replayed or overlap. Only changed rows are written, and the merge is published atomically.
    """
    spark = batch.sparkSession
    _validate_late_rows(batch)
    warehouse = Warehouse.open(spark, path)
    log = CommitLog(spark, path)
    warehouse.require(TABLES)
    commit = log.begin(CommitKind.UPSERT)
    if late := history.append_new_rows(batch, warehouse, log.folder(commit)):
        warehouse = _BatchMerge(warehouse, log.folder(commit), late).write()
        log.publish(commit)
    catalog.register_views(warehouse)
    return warehouse


class _BatchMerge:
    """Merges a single batch. Stored rows are scanned, but only affected rows are shuffled."""

    def __init__(self, stored: Warehouse, folder: str, late: Sources) -> None:
        self._spark = stored.spark
        self._stored = stored
        self._late = late
        self._draft = Warehouse(stored.spark, stored.folder, [*stored.merges, folder])
        self._earlier = history.read_source_history(stored)
        # Surrogate keys have no gaps, so the quality table's row counts are also the maximum keys.
        row_counts = stored.table(QUALITY_TABLE).filter(
            "area IN ('dimension_rows', 'fact_rows')"
        )
        self._last_keys = {
            row.check_name: int(row.value) for row in row_counts.collect()
        }

    def write(self) -> Warehouse:
        """Write the changes to all tables and return the updated warehouse."""
        self._write_dimensions()
        ids = self._touched_ids()
        affected = self._rows_of(ids)
        dimensions = {name: self._draft.table(name) for name in DIMENSIONS}
        for name in ("dim_customer", "dim_product"):
            member_ids = affected[_LATE_DIMENSION_REFERENCES[name]].select(
                column_names(name)[1]
            )
            dimensions[name] = filter_by_ids(dimensions[name], member_ids)

        def write_fact(
            name: str, column: str, get_changes: Callable[..., DataFrame]
        ) -> None:
            stored = filter_by_ids(self._stored.table(name), ids[column])
            self._draft.write(
                name, get_changes(stored, self._last_keys, affected, dimensions)
            )

        steps = {
            ORDER_FACT: partial(
                write_fact, ORDER_FACT, "order_id", fact_changes.changed_sales
            ),
            LEAD_FACT: partial(
                write_fact, LEAD_FACT, "mql_id", fact_changes.changed_leads
            ),
            "findings": lambda: materialize(_compute_quality_deltas(affected)),
        }
        self._write_quality_table(run_concurrently(self._spark, steps)["findings"])
        return self._draft

    def _write_dimensions(self) -> None:
        full_history = history.read_source_history(self._draft)

        def write(
            name: str, get_changes: Callable[..., DataFrame], *args: object
        ) -> None:
            stored = self._stored.table(name)
            self._draft.write(
                name, get_changes(stored, self._last_keys[name], self._late, *args)
            )

        def write_product_dimensions() -> None:
            write(
                "dim_product_category",
                dimension_changes.changed_categories,
                full_history,
            )
            categories = self._draft.table("dim_product_category")
            write("dim_product", dimension_changes.new_products, categories)

        new_dates = dimension_changes.find_new_dates(
            self._stored.table("dim_date"), self._late
        )
        steps = {
            "catalogue": write_product_dimensions,
            "days": partial(self._draft.write, "dim_date", new_dates),
            "customers": partial(
                write, "dim_customer", dimension_changes.new_customers
            ),
            "sellers": partial(
                write, "dim_seller", dimension_changes.changed_sellers, full_history
            ),
        }
        for name in dimension_changes.LABEL_SOURCES:
            steps[name] = partial(write, name, dimension_changes.new_labels, name)
        run_concurrently(self._spark, steps)

    def _touched_ids(self) -> dict[str, DataFrame]:
        """Return the ids in the batch and those of stored rows referencing new dimension members."""
        id_dfs = {
            column: [self._late[name] for name in names]
            for column, names in _SOURCES_BY_ID.items()
        }
        for dimension, source in _LATE_DIMENSION_REFERENCES.items():
            new_ids = (
                self._new_members(dimension).select(column_names(dimension)[1]).dropna()
            )
            id_dfs["order_id"].append(filter_by_ids(self._earlier[source], new_ids))
        if self._brings_unknown_deal_label():
            id_dfs["mql_id"].append(
                self._stored.table(LEAD_FACT).filter("is_converted = 0")
            )

        def get_ids(column: str) -> DataFrame:
            return materialize(
                union_all(df.select(column) for df in id_dfs[column]).distinct()
            )

        return run_concurrently(
            self._spark, {column: partial(get_ids, column) for column in id_dfs}
        )

    def _brings_unknown_deal_label(self) -> bool:
        """Return whether the batch adds an 'unknown' member that all unconverted leads look up."""
        unknown_members = []
        for name, (source, _) in dimension_changes.LABEL_SOURCES.items():
            if source == "closed_deals":
                is_unknown = forall(
                    array(*column_names(name)[1:]), lambda label: label == UNKNOWN
                )
                unknown_members.append(self._new_members(name).filter(is_unknown))
        return union_all(unknown_members).count() > 0

    def _new_members(self, name: str) -> DataFrame:
        changes = self._draft.last_changes(name)
        return changes.filter(changes[0] > self._last_keys[name])

    def _rows_of(self, ids: Mapping[str, DataFrame]) -> Sources:
        """Return the late rows plus historical rows (null `ARRIVAL`) that match any of `ids`."""

        def get_rows(name: str) -> DataFrame:
            dfs = [self._late[name]]
            remaining = self._earlier[name]
            for column, names in _SOURCES_BY_ID.items():
                if name in names:
                    dfs.append(filter_by_ids(remaining, ids[column]))
                    remaining = filter_by_ids(remaining, ids[column], "left_anti")
            return materialize(union_all(dfs))

        steps = {
            name: partial(get_rows, name)
            for names in _SOURCES_BY_ID.values()
            for name in names
        }
        return self._late.replace(**run_concurrently(self._spark, steps))

    def _write_quality_table(self, quality_deltas: DataFrame) -> None:
        def build_new_rows_check(name: str, last_key: int) -> Check:
            is_new = (
                "true"
                if name == "dim_date"
                else f"{column_names(name)[0]} > {last_key}"
            )
            area = "dimension_rows" if name in DIMENSIONS else "fact_rows"
            return Check(area, name, name, f"count_if({is_new})")

        checks = [
            build_new_rows_check(name, last_key)
            for name, last_key in self._last_keys.items()
        ]
        count_dfs = [
            _counts(self._stored.table(QUALITY_TABLE)),
            quality_deltas,
            evaluate_checks(checks, self._draft.last_changes),
        ]
        total = F.sum("value").cast("string").alias("value")
        totals = union_all(count_dfs).groupBy("area", "check_name").agg(total)
        translation_findings = source_notes(history.read_source_history(self._draft))
        self._draft.write(QUALITY_TABLE, totals.unionByName(translation_findings))


def _validate_late_rows(batch: DataFrame) -> None:
    if missing := [
        name for name in LATE_ROWS.schema.names if name not in batch.columns
    ]:
        raise ValueError(f"The late rows lack the columns {', '.join(missing)}")
    if not batch.filter(isnull(LINE_NO)).isEmpty():
        raise ValueError(
            f"Every late row needs a {LINE_NO}, by which a repeat is recognised"
        )


def _compute_quality_deltas(affected: Sources) -> DataFrame:
    """Compute quality count deltas from the affected ids only, as counts are additive over ids."""
    before = Sources(
        affected.spark, lambda name: affected[name].filter(isnull(ARRIVAL))
    )
    return _counts(run_source_checks(affected)).union(
        _counts(run_source_checks(before), sign=-1)
    )


def _counts(findings: DataFrame, sign: int = 1) -> DataFrame:
    counts = findings.filter("area != 'source_notes'")
    return counts.withColumn("value", col("value").try_cast("bigint") * sign)
