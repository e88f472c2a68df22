"""Full loads that build and publish a warehouse from the sources."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from martwright.operators.combine import run_concurrently
from martwright.quality.checks import (
    quality_table,
    run_source_checks,
    count_stored_model_rows,
)
from martwright.quality.markdown import write_markdown
from martwright.sources.csv_files import CsvFolder
from martwright.sources.schemas import SOURCES
from martwright.sources.tables import Sources
from martwright.storage.commits import CommitLog, CommitKind
from martwright.storage.scratch import materialize, scratch_scope
from martwright.warehouse import catalog, history
from martwright.warehouse.dimensions import DIMENSIONS, build_dimensions
from martwright.warehouse.facts import lead_fact, order_fact
from martwright.warehouse.sales import order_census
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT, QUALITY_TABLE
from martwright.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


class WarehouseLoad:
    """The steps of a full load, in order. Readers see the previous warehouse until `publish`.

    An interrupted load can simply be rerun; loads share no state.
    """

    def __init__(self, sources: Sources, path: str) -> None:
        self._sources = sources
        self._log = CommitLog(sources.spark, path)
        self._commit = self._log.begin(CommitKind.REPLACE)
        self._draft = Warehouse(sources.spark, self._log.folder(self._commit))

    @scratch_scope()
    def write_dimensions(self) -> None:
        """Write the twelve dimension tables."""
        dimensions = build_dimensions(self._sources)
        self._write({name: partial(dimensions.get, name) for name in dimensions})

    @scratch_scope()
    def write_facts(self, census: DataFrame | None = None) -> None:
        """Write both fact tables using keys from the stored dimensions; see `order_fact`."""
        dimensions = {name: self._draft.table(name) for name in DIMENSIONS}
        self._write(
            {
                ORDER_FACT: partial(order_fact, self._sources, dimensions, census),
                LEAD_FACT: partial(lead_fact, self._sources, dimensions),
            }
        )

    def write_quality_table(self, findings: DataFrame) -> None:
        """Write quality findings for the sources and stored tables. Findings never fail the load."""
        row_counts = count_stored_model_rows(self._draft)
        self._write({QUALITY_TABLE: partial(quality_table, findings, row_counts)})

    def keep_sources(self) -> None:
        """Write a snapshot of the sources, which is required to merge late-arriving rows."""
        history.keep_sources(self._draft, self._sources)

    def publish(self) -> Warehouse:
        """Atomically replace the previous warehouse with this one."""
        self._log.publish(self._commit)
        logger.info("Published %s", self._draft.folder)
        return self._draft

    def _write(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        def write_table(name: str) -> None:
            self._draft.write(name, builders[name]())
            logger.info("Wrote %s", name)

        run_concurrently(
            self._draft.spark, {name: partial(write_table, name) for name in builders}
        )


@scratch_scope()
def load_warehouse(sources: Sources, path: str, mergeable: bool = False) -> Warehouse:
    """Build all fifteen tables and publish them as the warehouse at `path`.

    A `mergeable` warehouse stores a snapshot of its sources so late-arriving rows can be merged.
    """
    load = WarehouseLoad(sources, path)
    if mergeable:
        load.keep_sources()
    steps = {
        "dimensions": load.write_dimensions,
        "census": partial(order_census, sources, "payments", "reviews"),
    }
    census = run_concurrently(sources.spark, steps)["census"]
    steps = {
        "facts": partial(load.write_facts, census),
        "findings": lambda: materialize(run_source_checks(sources, order_id=census)),
    }
    load.write_quality_table(run_concurrently(sources.spark, steps)["findings"])
    return load.publish()


@scratch_scope()
def full_refresh(
    exports: CsvFolder, warehouse_path: str, report_path: str, mergeable: bool = False
) -> Warehouse:
    """Load CSV exports into the warehouse, register its SQL views and write the quality report.

    An export missing a required file or column is rejected before anything is written.
    """
    spark = exports.spark
    parsed = exports.read(strict=True)
    # Each source feeds several tables, so stage a columnar copy to avoid re-parsing the CSV.
    staged = run_concurrently(
        spark, {name: partial(materialize, parsed[name]) for name in SOURCES}
    )
    warehouse = load_warehouse(
        Sources.from_frames(spark, staged), warehouse_path, mergeable
    )
    catalog.register_views(warehouse)
    write_markdown(warehouse.table(QUALITY_TABLE), report_path)
    return warehouse
