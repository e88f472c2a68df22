"""Builders for the order and lead fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from martwright.functions.labels import clean_label
from martwright.functions.measures import item_total_value
from martwright.functions.times import date_key
from martwright.operators.ranking import add_row_number_by_group_sizes, with_row_number
from martwright.operators.skew import lookup_join, with_salt_seed
from martwright.sources.tables import Sources
from martwright.warehouse import summaries
from martwright.warehouse.dimensions import LEAD_LABEL_DIMENSIONS, resolve_key
from martwright.warehouse.leads import SALES_TEAM_COLUMNS, leads
from martwright.warehouse.sales import (
    allocate_payments,
    order_census,
    find_hot_order_ids,
    join_items_with_orders,
)
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT, column_names

Dimensions = Mapping[str, DataFrame]

ORDER_FACT_DIMENSIONS = (
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_payment_type",
    "dim_order_status",
)
LEAD_FACT_DIMENSIONS = ("dim_seller", *LEAD_LABEL_DIMENSIONS, "dim_sales_team")

_ORDER_DATE_KEYS = {
    "purchase_date_key": summaries.PURCHASED,
    "approved_date_key": summaries.APPROVED,
    "delivered_carrier_date_key": summaries.SHIPPED,
    "delivered_customer_date_key": summaries.DELIVERED,
    "estimated_delivery_date_key": summaries.ESTIMATED_DELIVERY,
}


def order_fact(
    sources: Sources, dimensions: Dimensions, census: DataFrame | None = None
) -> DataFrame:
    """Return one row per item sold, with dimension keys and payment, review and delivery measures.

    Order-level measures repeat on every item of the order: sum `allocated_payment_value`, never
    `payment_value_total`. Dimension keys are resolved for items and orders before they are joined,
    so the wide rows are never shuffled. Row numbering only materializes them if `order_id` has hot
    keys. Pass `census` to reuse a precomputed `order_census` of the sources.
    """
    key, *columns = column_names(ORDER_FACT)
    if census is None:
        census = order_census(sources)
    if find_hot_order_ids(sources, census).loads:
        return with_row_number(
            build_order_fact_rows(sources, dimensions).select(*columns), key
        )
    group_sizes = census.withColumnRenamed("id", "order_id")
    # Number rows before allocating payments so both run in one pass over each order's sales.
    numbered = add_row_number_by_group_sizes(
        _sales_with_dimension_keys(sources, dimensions), key, "order_id", group_sizes
    )
    return allocate_payments(sources, numbered).select(key, *columns)


def build_order_fact_rows(sources: Sources, dimensions: Dimensions) -> DataFrame:
    """Build order fact rows without their surrogate key, keeping all item and order columns."""
    return allocate_payments(sources, _sales_with_dimension_keys(sources, dimensions))


def lead_fact(sources: Sources, dimensions: Dimensions) -> DataFrame:
    """Return one row per lead, converted or not, with dimension keys and declared deal values.

    Missing labels are looked up as 'unknown'. The key is null if no deal added that member.
    """
    key, *columns = column_names(LEAD_FACT)
    fact_df = build_lead_fact_rows(
        sources, dimensions, with_salt_seed(sources["closed_deals"])
    )
    return with_row_number(fact_df.select(*columns), key)


def build_lead_fact_rows(
    sources: Sources, dimensions: Dimensions, deals: DataFrame
) -> DataFrame:
    """Build lead fact rows without their surrogate key, keeping all lead and `deals` columns."""
    sellers = dimensions["dim_seller"].select("seller_id", "seller_key")
    deals = lookup_join(
        deals, sellers, "seller_id", sources.hot_keys("closed_deals", "seller_id")
    )
    fact_df = leads(sources, deals)
    for name, dimension in LEAD_LABEL_DIMENSIONS.items():
        fact_df = resolve_key(fact_df, dimensions[name], *dimension.key_order)
    return resolve_key(fact_df, dimensions["dim_sales_team"], *SALES_TEAM_COLUMNS)


def _sales_with_dimension_keys(sources: Sources, dimensions: Dimensions) -> DataFrame:
    """Join items to orders. Measures are larger than their inputs, so derive them post-shuffle."""
    sales = join_items_with_orders(
        sources,
        _items_with_dimension_keys(sources, dimensions),
        _orders_with_dimension_keys(sources, dimensions),
    )
    return sales.withColumn("item_total_value", item_total_value())


def _items_with_dimension_keys(sources: Sources, dimensions: Dimensions) -> DataFrame:
    lookups = {
        "seller_id": dimensions["dim_seller"].select("seller_id", "seller_key"),
        "product_id": dimensions["dim_product"].select(
            "product_id", "product_key", "category_key"
        ),
    }
    items = with_salt_seed(sources["order_items"])
    items = items.withColumn("shipping_limit_date_key", date_key("shipping_limit_date"))
    for join_key, lookup_df in lookups.items():
        items = lookup_join(
            items, lookup_df, join_key, sources.hot_keys("order_items", join_key)
        )
    return items


def _orders_with_dimension_keys(sources: Sources, dimensions: Dimensions) -> DataFrame:
    orders = with_salt_seed(sources["orders"])
    orders = orders.withColumn("order_status", clean_label("order_status"))
    orders = resolve_key(orders, dimensions["dim_order_status"], "order_status")
    customers = dimensions["dim_customer"].select("customer_id", "customer_key")
    orders = lookup_join(
        orders, customers, "customer_id", sources.hot_keys("orders", "customer_id")
    )

    payments = sources["payments"]
    if not sources.hot_keys("payments", "order_id").loads:
        # Repartition so the distinct type count, the sums and the join share one shuffle.
        payments = payments.repartition("order_id")
    payments = summaries.payment_summary(payments)
    payments = payments.withColumnRenamed("payment_type_group", "payment_type")
    payments = resolve_key(payments, dimensions["dim_payment_type"], "payment_type")
    for summary in (payments, summaries.review_summary(sources["reviews"])):
        orders = lookup_join(
            orders, summary, "order_id", sources.hot_keys("orders", "order_id")
        )
    date_keys = {
        key: date_key(time_column) for key, time_column in _ORDER_DATE_KEYS.items()
    }
    return orders.withColumns({**date_keys, **summaries.delivery_measures()})
