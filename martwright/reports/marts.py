"""Data access for reports, backed by either the stored star schema or the raw source tables."""

from __future__ import annotations

from collections.abc import Collection
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from martwright.functions.times import year_from_date_key
from martwright.operators.dedup import keep_first
from martwright.operators.skew import HotKeys, lookup_join, with_salt_seed
from martwright.quality.checks import AREAS, CHECKS_PER_AREA, expected_quality_table
from martwright.sources.tables import Sources
from martwright.storage.commits import CommitLog
from martwright.warehouse import members
from martwright.warehouse.dimensions import build_dimension, resolve_key
from martwright.warehouse.leads import lead_totals
from martwright.warehouse.members import CATEGORY, ENGLISH_CATEGORY
from martwright.warehouse.sales import sales, seller_ids, single_sales
from martwright.warehouse.schemas import (
    LEAD_FACT,
    ORDER_FACT,
    QUALITY_TABLE,
    column_names,
)
from martwright.warehouse.store import Warehouse


class Mart(Protocol):
    """Query interface for reports. Reads only the tables needed for the requested columns."""

    def sales(
        self, *columns: str, year: int | None = None, state: str | None = None
    ) -> DataFrame:
        """Return `order_id`, `units` and `columns`, filtered by purchase year and customer state.

        Each row represents `units` sales, or a single sale if `order_item_id` is requested.
        `columns` may also include `purchase_year`, `purchase_date_key`, `item_total_value`,
        `payment_value_total`, `payment_type_group`, `review_score_avg`, `review_count`, the
        delivery measures, `customer_state` and `category`. `customer_ref` and `known_seller_id`
        identify known customers and sellers and are null otherwise. `seller_ref` is the join key
        to `sellers`.
        """

    def leads(self, *columns: str, origin: str | None = None) -> DataFrame:
        """Return `units`, `is_converted` and `columns` for leads, filtered by origin.

        Each row represents `units` leads. `columns` may include `conversion_delay_days` (mean),
        `declared_monthly_revenue` (sum), `first_contact_date_key`, `origin`, `business_segment`,
        `sr_id` and `seller_ref`.
        """

    def sellers(self) -> DataFrame:
        """Return `seller_ref` and `seller_id` for each seller in the marketplace or in a deal."""

    def customers(self) -> DataFrame:
        """Return one row per customer account, including `customer_state`."""

    def products(self) -> DataFrame:
        """Return one row per product, including `category_key`."""

    def origins(self) -> DataFrame:
        """Return one row per lead `origin`."""

    def quality(self, areas: Collection[str] = AREAS) -> DataFrame:
        """Return `area`, `check_name` and `value` for the data quality checks in `areas`."""

    def quality_outline(self, measured_areas: Collection[str]) -> DataFrame:
        """Return every check's `area` and `value`. `value` may be null outside `measured_areas`."""


class SourceMart:
    """Mart that queries the raw source tables directly, without a warehouse load."""

    def __init__(self, sources: Sources) -> None:
        self._sources = sources

    def sales(
        self, *columns: str, year: int | None = None, state: str | None = None
    ) -> DataFrame:
        raw_columns = [
            "seller_id" if column == "seller_ref" else column for column in columns
        ]
        read_sales = single_sales if "order_item_id" in columns else sales
        df = read_sales(self._sources, *raw_columns, year=year, state=state).select(
            "order_id", "units", *raw_columns
        )
        return df.withColumnRenamed("seller_id", "seller_ref")

    def leads(self, *columns: str, origin: str | None = None) -> DataFrame:
        raw_columns = [
            "seller_id" if column == "seller_ref" else column for column in columns
        ]
        df = lead_totals(self._sources, *raw_columns, origin=origin)
        return df.withColumnRenamed("seller_id", "seller_ref")

    def sellers(self) -> DataFrame:
        return seller_ids(self._sources).withColumn("seller_ref", col("seller_id"))

    def customers(self) -> DataFrame:
        return keep_first(self._sources["customers"], "customer_id", "customer_state")

    def products(self) -> DataFrame:
        categories = build_dimension(self._sources, "dim_product_category")
        return resolve_key(members.products(self._sources), categories, CATEGORY)

    def origins(self) -> DataFrame:
        return members.lead_labels(self._sources, "mql", "origin")

    def quality(self, areas: Collection[str] = AREAS) -> DataFrame:
        return expected_quality_table(self._sources, areas)

    def quality_outline(self, measured_areas: Collection[str]) -> DataFrame:
        results = self.quality(measured_areas).select("area", "value")
        # Each check yields exactly one row, so skipped checks can be listed without running them.
        skipped_areas = lit(
            [area for area in CHECKS_PER_AREA.elements() if area not in measured_areas]
        )
        placeholders = results.sparkSession.range(1, numPartitions=1).select(
            explode(skipped_areas), lit(None)
        )
        return results.union(placeholders)


class WarehouseMart:
    """Mart that queries the stored star schema, so one load can serve many reports."""

    # Maps each report column stored in a dimension to its (dimension table, column name).
    _ATTRIBUTES = {
        "customer_state": ("dim_customer", "customer_state"),
        "category": ("dim_product_category", ENGLISH_CATEGORY),
        "payment_type_group": ("dim_payment_type", "payment_type"),
        "origin": ("dim_lead_origin", "origin"),
        "business_segment": ("dim_business_segment", "business_segment"),
        "sr_id": ("dim_sales_team", "sr_id"),
    }
    _REFS = {"customer_key": "customer_ref", "seller_key": "seller_ref"}

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._hot_keys: dict[str, HotKeys] = {}

    def sales(
        self, *columns: str, year: int | None = None, state: str | None = None
    ) -> DataFrame:
        fact_df = self._warehouse.order_fact(year)
        df = self._star(ORDER_FACT, fact_df, columns, customer_state=state)
        derived_columns = {
            "units": expr("1L"),
            "purchase_year": year_from_date_key("purchase_date_key"),
            "known_seller_id": col("seller_ref"),
        }
        return df.withColumns(derived_columns).select("order_id", "units", *columns)

    def leads(self, *columns: str, origin: str | None = None) -> DataFrame:
        df = self._star(
            LEAD_FACT, self._warehouse.table(LEAD_FACT), columns, origin=origin
        )
        return df.select(expr("1L AS units"), "is_converted", *columns)

    def sellers(self) -> DataFrame:
        return self._warehouse.table("dim_seller").selectExpr(
            "seller_id", "seller_key seller_ref"
        )

    def customers(self) -> DataFrame:
        return self._warehouse.table("dim_customer")

    def products(self) -> DataFrame:
        return self._warehouse.table("dim_product")

    def origins(self) -> DataFrame:
        return self._warehouse.table("dim_lead_origin")

    def quality(self, areas: Collection[str] = AREAS) -> DataFrame:
        return self._warehouse.table(QUALITY_TABLE).filter(col("area").isin(*areas))

    def quality_outline(self, measured_areas: Collection[str]) -> DataFrame:
        return self._warehouse.table(QUALITY_TABLE).select("area", "value")

    def _star(
        self,
        fact_table: str,
        df: DataFrame,
        columns: tuple[str, ...],
        **filters: str | None,
    ) -> DataFrame:
        """Join fact rows to the dimensions needed for `columns` and apply any non-null filters."""
        df = with_salt_seed(df)
        for name, (dimension, column) in self._ATTRIBUTES.items():
            filter_value = filters.get(name)
            if name not in columns and filter_value is None:
                continue
            key = column_names(dimension)[0]
            dim_df = self._warehouse.table(dimension).select(
                key, col(column).alias(name)
            )
            if filter_value is not None:
                dim_df = dim_df.filter(col(name) == filter_value)
            how = "left" if filter_value is None else "inner"
            hot_keys = self._hot_keys.setdefault(
                key, HotKeys(self._warehouse.table(fact_table), key)
            )
            df = lookup_join(df, dim_df, key, hot_keys, how)
        return df.withColumnsRenamed(self._REFS)


def open_mart(spark: SparkSession, folder: str) -> Mart:
    """Return a mart over the warehouse in `folder`, falling back to its Parquet sources."""
    if CommitLog(spark, folder).current():
        return WarehouseMart(Warehouse.open(spark, folder))
    return SourceMart(Sources.from_parquet(spark, folder))
