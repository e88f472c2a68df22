"""Dimension inserts and updates for a batch of late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, isnull, struct

from martwright.functions.labels import clean_label, label_or_unknown, or_unknown
from martwright.operators.membership import filter_by_ids
from martwright.operators.ranking import with_row_number
from martwright.sources.tables import Sources
from martwright.warehouse import members
from martwright.warehouse.dimensions import DIMENSIONS, resolve_key
from martwright.warehouse.history import ARRIVAL
from martwright.warehouse.members import CATEGORY

# Maps each label-only dimension to its source table and label normalization function.
LABEL_SOURCES = {
    "dim_payment_type": ("payments", clean_label),
    "dim_order_status": ("orders", clean_label),
    "dim_lead_origin": ("mql", label_or_unknown),
    "dim_business_segment": ("closed_deals", label_or_unknown),
    "dim_lead_type": ("closed_deals", label_or_unknown),
    "dim_lead_profile": ("closed_deals", label_or_unknown),
    "dim_sales_team": ("closed_deals", or_unknown),
}


def find_new_dates(stored: DataFrame, late: Sources) -> DataFrame:
    """Return the dates in the batch that are not yet in the date dimension."""
    return members.days(late).join(stored, "date_key", "left_anti")


def new_labels(stored: DataFrame, last_key: int, late: Sources, name: str) -> DataFrame:
    """Return the new members of a dimension listed in `LABEL_SOURCES`."""
    (source, normalize), columns = LABEL_SOURCES[name], DIMENSIONS[name].key_order
    label_groups = late[source].groupBy(
        *(normalize(column).alias(column) for column in columns)
    )
    return _assign_surrogate_keys(
        label_groups.agg(F.min(ARRIVAL).alias(ARRIVAL)), stored, last_key, *columns
    )


def new_customers(stored: DataFrame, last_key: int, late: Sources) -> DataFrame:
    """Return new customers. Existing customers keep their original row."""
    return _assign_surrogate_keys(
        members.customers(late), stored, last_key, "customer_id"
    )


def new_products(
    stored: DataFrame, last_key: int, late: Sources, categories: DataFrame
) -> DataFrame:
    """Return new products. The `categories` dimension must already reflect this batch."""
    products_df = resolve_key(members.products(late), categories, CATEGORY)
    return _assign_surrogate_keys(products_df, stored, last_key, "product_id")


def changed_sellers(
    stored: DataFrame, last_key: int, late: Sources, whole: Sources
) -> DataFrame:
    """Return new sellers, plus sellers inferred from deals whose address has now arrived."""
    deal_sellers_df = late["closed_deals"].select("seller_id", ARRIVAL).dropna()
    arrivals_df = _first_arrival_by_member(
        late["sellers"].select(*deal_sellers_df.columns).union(deal_sellers_df),
        "seller_id",
    )
    affected_df = whole["sellers"].join(
        arrivals_df, struct("seller_id") == col("member"), "left_semi"
    )
    sellers_df = members.sellers(late.replace(sellers=affected_df))
    sellers_df = sellers_df.join(arrivals_df, struct("seller_id") == col("member"))
    return _assign_surrogate_keys(
        sellers_df, stored, last_key, "seller_id", revise=True
    )


def changed_categories(
    stored: DataFrame, last_key: int, late: Sources, whole: Sources
) -> DataFrame:
    """Return new categories, plus those renamed by a new translation or spelling."""
    cleaned_df = late["products"].withColumn(CATEGORY, clean_label(CATEGORY))
    categories_df = members.categories(whole).join(
        _first_arrival_by_member(cleaned_df, CATEGORY),
        struct(CATEGORY) == col("member"),
        "left",
    )
    return _assign_surrogate_keys(
        categories_df, stored, last_key, CATEGORY, revise=True
    )


def _first_arrival_by_member(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(struct(column).alias("member")).agg(F.min(ARRIVAL).alias(ARRIVAL))


def _assign_surrogate_keys(
    candidates_df: DataFrame,
    stored: DataFrame,
    last_key: int,
    *natural_key_columns: str,
    revise: bool = False,
) -> DataFrame:
    """Assign new members keys in arrival order. `revise` adds updates, which keep their keys."""
    key, *columns = stored.columns
    # Wrap the natural key in a struct, which is never null, to make the join null-safe.
    natural_key = struct(*natural_key_columns)
    attributes = struct(*columns)
    incoming_df = candidates_df.withColumn("member", natural_key)
    existing_df = stored.select(
        key, natural_key.alias("member"), attributes.alias("stored")
    )
    # Filter the existing rows first to avoid shuffling members that are not in the batch.
    joined_df = incoming_df.join(
        filter_by_ids(existing_df, incoming_df.select("member")), "member", "left"
    )
    changes_df = joined_df.filter(
        ~attributes.eqNullSafe(col("stored")) if revise else isnull(key)
    )
    numbered_df = with_row_number(
        changes_df.select(key, *columns, ARRIVAL),
        "place",
        [asc_nulls_first(key), ARRIVAL],
    )
    return numbered_df.withColumn(key, coalesce(key, col("place") + last_key))
