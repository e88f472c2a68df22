"""The analyst-facing catalog of warehouse tables and views, with SQL access."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.reports import funnel, sales
from martwright.reports.marts import Mart, WarehouseMart
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT, TABLES
from martwright.warehouse.store import Warehouse


@dataclass(frozen=True)
class View:
    """A report that is computed from `tables` whenever it is read."""

    report: Callable[[Mart], DataFrame]
    tables: tuple[str, ...]


VIEWS = {
    "vw_sales_monthly": View(sales.monthly_sales, (ORDER_FACT,)),
    "vw_category_performance": View(
        sales.category_performance, (ORDER_FACT, "dim_product_category")
    ),
    "vw_lead_funnel": View(funnel.lead_funnel, (LEAD_FACT, "dim_lead_origin")),
}


def has_view(warehouse: Warehouse, name: str) -> bool:
    """Return whether the view is defined and all of its underlying tables exist."""
    return name in VIEWS and all(map(warehouse.has_table, VIEWS[name].tables))


def view(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the named view as a DataFrame."""
    return VIEWS[name].report(WarehouseMart(warehouse))


def register_views(warehouse: Warehouse) -> None:
    """Register the fifteen tables and three views as temp views in the warehouse's session."""
    for name in TABLES:
        warehouse.table(name).createOrReplaceTempView(name)
    for name in VIEWS:
        view(warehouse, name).createOrReplaceTempView(name)


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL on the warehouse. Parameters bind to `:name` markers and are never parsed as SQL.

    Invalid SQL raises Spark's `AnalysisException`, which reports the position of the error.
    """
    register_views(warehouse)
    return warehouse.spark.sql(statement, args=dict(parameters or {}))
