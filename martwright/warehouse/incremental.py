"""Incremental merges into stored tables between full loads. All merges are idempotent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    struct,
)

from martwright.operators.combine import run_concurrently, union_all
from martwright.operators.ranking import with_row_number
from martwright.operators.skew import lookup_join
from martwright.sources.csv_drops import read_drops
from martwright.sources.schemas import LINE_NO, SOURCES
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize, scratch_scope
from martwright.storage.table import StoredTable
from martwright.warehouse.sales import allocate_payments, single_sales
from martwright.warehouse.schemas import column_names


class IncrementalOrderTable:
    """An orders table updated incrementally from incoming order files."""

    _COLUMNS = SOURCES["orders"].schema.names

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._orders = StoredTable(spark, f"{path}/orders", key="order_id")
        self._set_aside = StoredTable(
            spark, f"{path}/without_order_id", key="file_name"
        )

    def start_from(self, orders: DataFrame) -> None:
        """Overwrite the table with a full orders export, including duplicates and null ids."""
        file_metadata = [
            "string(NULL) AS file_name",
            "cast(NULL AS timestamp_ntz) AS received_at",
        ]
        self._orders.replace(orders.selectExpr(*self._COLUMNS, *file_metadata))

    @scratch_scope()
    def merge(self, drops: DataFrame) -> None:
        """Upsert the latest record for each order, replacing all stored rows of that order.

        Incoming records are compared with previously merged ones, so files may arrive out of
        order. Records without an order id are quarantined, keyed by file name.
        """
        records = materialize(read_drops(drops, "orders"))
        self._set_aside.upsert(records.filter("order_id IS NULL"))

        incoming = records.filter("order_id IS NOT NULL").withColumn(
            "stored", lit(False)
        )
        merged = (
            self._orders.read()
            .filter("file_name IS NOT NULL")
            .join(incoming.select("order_id").distinct(), "order_id", "left_semi")
            .withColumn("stored", lit(True))
        )
        recency = struct("received_at", "file_name", *self._COLUMNS, "stored")
        latest = (
            union_all([incoming, merged])
            .groupBy("order_id")
            .agg(F.max(recency).alias("row"))
        )
        self._orders.upsert(latest.select("row.*").filter("NOT stored").drop("stored"))

    def orders(self) -> DataFrame:
        """Return the current orders; `file_name` is null for rows from the full export."""
        return self._orders.read().select(*self._COLUMNS, "file_name")

    def set_aside(self) -> DataFrame:
        """Return the records quarantined for having no order id."""
        return self._set_aside.read()


class CustomerDimension:
    """An SCD Type 1 dimension holding each customer's latest row under a stable surrogate key."""

    _ATTRIBUTES = column_names("dim_customer")[2:]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, key="customer_key")

    @scratch_scope()
    def merge(self, batch: DataFrame) -> None:
        """Upsert customers, assigning sequential keys to new ones in order of first appearance.

        `line_no` must increase across batches, so CSV batches must supply their own: a row whose
        `line_no` does not exceed that of the customer's stored row is treated as already merged.
        """
        latest = struct(*self._ATTRIBUTES, col(LINE_NO).alias("last_line_no"))
        customers = (
            batch.groupBy("customer_id")
            .agg(
                max_by(latest, LINE_NO).alias("latest"),
                F.min(LINE_NO).alias("first_line_no"),
            )
            .select("customer_id", "latest.*", "first_line_no")
        )
        changed, max_key = self._against_stored(customers)
        # New customers have a null key and sort first, so their row numbers start at 1.
        numbered = with_row_number(
            changed, "place", [asc_nulls_first("known_key"), "first_line_no"]
        )
        key = coalesce("known_key", col("place") + max_key).alias("customer_key")
        self._table.upsert(
            numbered.select(key, "customer_id", *self._ATTRIBUTES, "last_line_no")
        )

    def read(self) -> DataFrame:
        """Return one row per customer id, treating null as a single id."""
        return self._table.read()

    def _against_stored(self, customers: DataFrame) -> tuple[DataFrame, int]:
        """Return new or updated customers with their `known_key`, and the maximum key in use."""
        if not self._table.exists():
            return customers.withColumn("known_key", lit(None).cast("bigint")), 0
        stored = self.read().selectExpr(
            "customer_key AS known_key",
            "customer_id AS known_id",
            "last_line_no AS known_line_no",
        )
        same_id = expr("customer_id <=> known_id")
        # Semi-join first so a small batch can be broadcast, avoiding a shuffle of the stored rows.
        matched = customers.join(
            stored.join(customers, same_id, "left_semi"), same_id, "left"
        )
        changed = matched.filter("known_key IS NULL OR last_line_no > known_line_no")
        max_key = stored.agg(F.max("known_key")).first()[0]
        return changed.drop("known_id", "known_line_no"), max_key or 0


class IncrementalOrderFact:
    """Each sale's value, allocated payment and review score, updated from late-arriving rows."""

    _SOURCES = ("orders", "order_items", "payments", "reviews")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, key="order_id")

    def rebuild(self, sources: Sources) -> None:
        """Recompute the fact table from `sources` and overwrite it."""
        self._table.replace(self._rows(sources))

    @scratch_scope()
    def merge(self, history: Sources, late: Sources) -> Sources:
        """Recompute only the orders affected by `late`, using their historical and late rows.

        `history` must contain all rows so far, including previously merged ones. Pass the returned
        sources as `history` to the next merge.
        """
        ids = union_all(late[name].select("order_id") for name in self._SOURCES)
        affected_ids = materialize(ids.dropna().distinct())

        def get_affected_rows(name: str) -> DataFrame:
            hot_keys = history.hot_keys(name, "order_id")
            existing = lookup_join(
                history[name], affected_ids, "order_id", hot_keys, "left_semi"
            )
            return materialize(existing.unionByName(late[name]))

        steps = {name: partial(get_affected_rows, name) for name in self._SOURCES}
        self._table.upsert(
            self._rows(history.replace(**run_concurrently(history.spark, steps)))
        )
        merged = {name: history[name].unionByName(late[name]) for name in self._SOURCES}
        return history.replace(**merged)

    def read(self) -> DataFrame:
        """Return one row per sale."""
        return self._table.read()

    @staticmethod
    def _rows(sources: Sources) -> DataFrame:
        base_columns = ("order_item_id", "purchase_date_key", "item_total_value")
        sales = single_sales(
            sources, *base_columns, "payment_value_total", "review_score_avg"
        )
        return allocate_payments(sources, sales).select(
            "order_id", *base_columns, "allocated_payment_value", "review_score_avg"
        )
