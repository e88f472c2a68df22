"""Fact inserts and updates for a batch of late-arriving rows.

Source rows have no unique ID and can be duplicated, so recomputed fact rows are matched to their
surrogate keys by position. Recomputed and stored rows are both sorted by their pre-batch values,
then joined on row number. Sorting spreads even heavily duplicated rows across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from martwright.operators.ranking import with_row_number
from martwright.operators.skew import SALT_SEED_COLUMN, lookup_join, with_salt_seed
from martwright.sources.tables import Sources
from martwright.warehouse.facts import (
    Dimensions,
    build_lead_fact_rows,
    build_order_fact_rows,
)
from martwright.warehouse.history import ARRIVAL
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT, column_names

# Columns derived only from a sale's own item and order rows, which late data cannot change.
_IMMUTABLE_SALE_COLUMNS = (
    "order_id",
    "order_item_id",
    "order_status_key",
    *(name for name in column_names(ORDER_FACT) if name.endswith("_date_key")),
    "price",
    "freight_value",
    "delivery_delay_days",
    "delivery_difference_days",
    "approval_delay_hours",
)


def changed_sales(
    stored: DataFrame,
    last_keys: Mapping[str, int],
    touched: Sources,
    dimensions: Dimensions,
) -> DataFrame:
    """Return new and updated sales, given all source and `stored` rows for the affected orders."""
    sources = touched.replace(
        order_items=touched["order_items"].withColumnRenamed(ARRIVAL, "item_arrival")
    )
    # Keys above a dimension's previous maximum are new in this batch, so the stored row has a null.
    prior_keys = {
        key: when(col(key) <= last_keys[name], col(key)).alias(key)
        for name in ("dim_customer", "dim_seller", "dim_product")
        for key in column_names(name)[:1]
    }
    recomputed_df = build_order_fact_rows(sources, dimensions).withColumns(
        {
            "is_new": coalesce(ARRIVAL, "item_arrival").isNotNull(),
            "looks": struct(*_IMMUTABLE_SALE_COLUMNS, *prior_keys.values()),
        }
    )
    stored = stored.withColumn("looks", struct(*_IMMUTABLE_SALE_COLUMNS, *prior_keys))
    return _assign_surrogate_keys(
        ORDER_FACT, recomputed_df, stored, last_keys[ORDER_FACT]
    )


def changed_leads(
    stored: DataFrame,
    last_keys: Mapping[str, int],
    touched: Sources,
    dimensions: Dimensions,
) -> DataFrame:
    """Return new and updated leads. A lead's first deal reuses the key of its unconverted row."""
    deals_df = with_salt_seed(touched["closed_deals"])
    all_deals_late = count(ARRIVAL) == count("*")
    first_deals_df = deals_df.groupBy("mql_id").agg(
        when(all_deals_late, F.min(ARRIVAL)).alias("first_deal")
    )
    sources = touched.replace(
        mql=with_salt_seed(touched["mql"]).withColumnRenamed(ARRIVAL, "lead_arrival")
    )
    deals_df = lookup_join(
        deals_df, first_deals_df, "mql_id", sources.hot_keys("closed_deals", "mql_id")
    )
    is_additional_deal = ~col(ARRIVAL).eqNullSafe(col("first_deal"))
    is_converted = col("is_converted") == 1
    recomputed_df = build_lead_fact_rows(sources, dimensions, deals_df).withColumns(
        {
            "is_new": isnotnull("lead_arrival") | is_additional_deal,
            "looks": _lead_signature(is_converted & isnull(ARRIVAL)),
        }
    )
    stored = stored.withColumn("looks", _lead_signature(is_converted))
    return _assign_surrogate_keys(
        LEAD_FACT, recomputed_df, stored, last_keys[LEAD_FACT]
    )


def _lead_signature(had_deal: Column) -> Column:
    attributes = struct(*column_names(LEAD_FACT)[1:])
    lead_columns = ("mql_id", "origin_key", "first_contact_date_key")
    return struct(*lead_columns, when(had_deal, attributes).alias("with_deal"))


def _assign_surrogate_keys(
    name: str, recomputed_df: DataFrame, stored: DataFrame, last_key: int
) -> DataFrame:
    key, *columns = column_names(name)
    attributes = struct(*columns)
    order_by = ["is_new", "looks", SALT_SEED_COLUMN]
    before_df = with_row_number(stored, "place", ["looks", key])
    after_df = with_row_number(
        recomputed_df.select(*columns, *order_by), "place", order_by
    )
    next_key = col("place") + (last_key - before_df.count())
    return (
        after_df.join(
            before_df.select("place", key, attributes.alias("stored")), "place", "left"
        )
        .filter(~attributes.eqNullSafe(col("stored")))
        .withColumn(key, coalesce(key, next_key))
    )
