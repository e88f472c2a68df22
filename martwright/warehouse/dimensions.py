"""Builders for the twelve dimension tables, with consecutive surrogate keys starting at 1."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from martwright.operators.combine import run_concurrently
from martwright.operators.ranking import deduplicate_with_row_number, with_row_number
from martwright.sources.schemas import LINE_NO
from martwright.sources.tables import Sources
from martwright.warehouse import members
from martwright.warehouse.members import CATEGORY
from martwright.warehouse.schemas import column_names


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension definition. Surrogate keys are assigned in `key_order`, nulls last."""

    members: Callable[[Sources], DataFrame]
    key_order: tuple[str, ...] = ()


def _lead_label_dimension(source: str, column: str) -> DimensionSpec:
    return DimensionSpec(
        partial(members.lead_labels, source=source, column=column), (column,)
    )


LEAD_LABEL_DIMENSIONS = {
    "dim_lead_origin": _lead_label_dimension("mql", "origin"),
    "dim_business_segment": _lead_label_dimension("closed_deals", "business_segment"),
    "dim_lead_type": _lead_label_dimension("closed_deals", "lead_type"),
    "dim_lead_profile": _lead_label_dimension("closed_deals", "lead_behaviour_profile"),
}

DIMENSIONS = {
    "dim_date": DimensionSpec(members.days),
    "dim_customer": DimensionSpec(members.customers, (LINE_NO,)),
    "dim_seller": DimensionSpec(members.sellers, (LINE_NO, "seller_id")),
    "dim_product_category": DimensionSpec(members.categories, (CATEGORY,)),
    "dim_product": DimensionSpec(members.products, (LINE_NO,)),
    "dim_payment_type": DimensionSpec(members.payment_types, ("payment_type",)),
    "dim_order_status": DimensionSpec(members.order_statuses, ("order_status",)),
    **LEAD_LABEL_DIMENSIONS,
    "dim_sales_team": DimensionSpec(members.sales_teams, ("sdr_id", "sr_id")),
}


def build_dimensions(
    sources: Sources, names: Collection[str] = tuple(DIMENSIONS)
) -> dict[str, DataFrame]:
    """Build the named dimensions concurrently, including their surrogate keys."""
    required_names = (
        [*names, "dim_product_category"] if "dim_product" in names else names
    )
    dimensions = run_concurrently(
        sources.spark,
        {
            name: partial(_build_with_surrogate_keys, sources, name)
            for name in required_names
        },
    )
    if "dim_product" in dimensions:
        dimensions["dim_product"] = resolve_key(
            dimensions["dim_product"], dimensions["dim_product_category"], CATEGORY
        )
    return {name: dimensions[name].select(*column_names(name)) for name in names}


def build_dimension(sources: Sources, name: str) -> DataFrame:
    """Build a single dimension, including its surrogate keys."""
    return build_dimensions(sources, [name])[name]


def resolve_key(
    df: DataFrame, dimension_df: DataFrame, *label_columns: str
) -> DataFrame:
    """Add a label dimension's surrogate key using a null-safe join. Unmatched rows get a null key.

    Built dimensions are materialized, so Spark broadcasts the dimension if its actual size allows
    and otherwise handles skewed labels automatically.
    """
    aliases = {column: f"_{column}" for column in label_columns}
    lookup_df = dimension_df.select(
        dimension_df.columns[0], *label_columns
    ).withColumnsRenamed(aliases)
    join_conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return df.join(lookup_df, join_conditions, "left").drop(*aliases.values())


def _build_with_surrogate_keys(sources: Sources, name: str) -> DataFrame:
    spec = DIMENSIONS[name]
    key = column_names(name)[0]
    if name == "dim_customer":
        return deduplicate_with_row_number(
            sources["customers"], key, "customer_id", LINE_NO
        )
    if name == "dim_product":
        products_df = deduplicate_with_row_number(
            sources["products"], key, "product_id", LINE_NO
        )
        return members.clean_products(products_df)
    members_df = spec.members(sources)
    if not spec.key_order:
        return members_df
    order_by = [asc_nulls_last(column) for column in spec.key_order]
    return with_row_number(members_df, key, order_by)
