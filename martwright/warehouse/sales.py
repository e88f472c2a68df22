"""Sales straight from the sources, joined only as far as the wanted columns require.

A sale is an item row paired with an order row of the same id. Repeated rows multiply, every status
counts, and null ids never match.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull, to_date, when

from martwright.functions.labels import clean_label
from martwright.functions.measures import item_total_value
from martwright.functions.times import date_key, in_year, month_number
from martwright.operators.dedup import keep_first
from martwright.operators.ranking import add_cumulative_sizes
from martwright.operators.skew import (
    HotKeys,
    HotJoinKeys,
    AggregationSpec,
    lookup_join,
    skew_join,
    aggregate_and_join,
    with_group_total,
    with_salt_seed,
)
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.warehouse import members
from martwright.warehouse.members import CATEGORY, ENGLISH_CATEGORY
from martwright.warehouse.summaries import (
    PURCHASED,
    delivery_measures,
    item_summary,
    payment_summary,
    review_summary,
)

_CUSTOMER_COLUMNS = {"customer_ref", "customer_state", "customer_unique_id"}
_PAYMENT_COLUMNS = {"payment_value_total", "payment_type_group"}
_REVIEW_COLUMNS = {"review_score_avg", "review_count"}
_ITEM_LOOKUP_COLUMNS = {"seller_state", "known_seller_id", "category"}
# Measures that are added up or averaged over the sales of a row, instead of telling rows apart.
_SUM_COLUMNS = {"item_total_value", "freight_value"}
_AVG_COLUMNS = {"delivery_delay_days"}


def sales(
    sources: Sources, *columns: str, year: int | None = None, state: str | None = None
) -> DataFrame:
    """`order_id`, `units` and `columns` for the sales of a purchase year and customer state.

    A row stands for `units` sales. Each side is added up before the join, so an id that is repeated
    on both costs its rows and not their product. `item_total_value` and `freight_value` are totals
    over the row's sales and `delivery_delay_days` is their mean; each is known for all or for none.

    `columns` may also name any other order or item column, the delivery measures, `purchase_year`,
    `purchase_month`, `purchase_day`, `purchase_date_key`, and the columns listed above.
    """
    wanted = set(columns)
    orders = order_rows(sources, wanted, year, state)
    hot_items, hot_orders = _hot_orders(sources)
    item_level = {*sources["order_items"].columns, *_ITEM_LOOKUP_COLUMNS}
    if not wanted & item_level:
        sold = lookup_join(
            orders,
            item_summary(sources["order_items"]),
            "order_id",
            hot_orders,
            "inner",
        )
        return sold.select("order_id", "units", *columns)

    summed = sorted(wanted & _SUM_COLUMNS | {"units"})
    averaged = sorted(wanted & _AVG_COLUMNS)
    per_items = AggregationSpec(
        item_rows(sources, wanted),
        hot_items,
        by=[*sorted((wanted & item_level) - _SUM_COLUMNS), *map(isnull, summed)],
        figures=[F.sum(name).alias(name) for name in summed],
    )
    per_orders = AggregationSpec(
        orders,
        hot_orders,
        by=[
            *sorted(wanted - item_level - _SUM_COLUMNS - _AVG_COLUMNS),
            *map(isnull, averaged),
        ],
        figures=[
            count("*").alias("copies"),
            *(avg(name).alias(name) for name in averaged),
        ],
    )
    sold = aggregate_and_join(per_items, per_orders, "order_id")
    multiplied = sold.withColumns({name: col(name) * col("copies") for name in summed})
    return multiplied.select("order_id", "units", *columns)


def single_sales(
    sources: Sources, *wanted: str, year: int | None = None, state: str | None = None
) -> DataFrame:
    """One row per sale, with at least the wanted columns of `sales`."""
    orders = order_rows(sources, set(wanted), year, state)
    return join_items_with_orders(sources, item_rows(sources, wanted), orders)


def order_rows(
    sources: Sources,
    wanted: set[str],
    year: int | None = None,
    state: str | None = None,
) -> DataFrame:
    """The order rows that pass the filters, with at least the wanted order-level columns."""
    orders = with_salt_seed(sources["orders"])
    if year is not None:
        orders = orders.filter(in_year(PURCHASED, year))
    if state is not None:
        orders = _with_customers(sources, orders, wanted | {"customer_state"})
        orders = orders.filter(col("customer_state") == state)
    elif wanted & _CUSTOMER_COLUMNS:
        orders = _with_customers(sources, orders, wanted)

    repeated = sources.hot_keys("orders", "order_id")
    if wanted & _PAYMENT_COLUMNS:
        orders = lookup_join(
            orders, payment_summary(sources["payments"]), "order_id", repeated
        )
    if wanted & _REVIEW_COLUMNS:
        orders = lookup_join(
            orders, review_summary(sources["reviews"]), "order_id", repeated
        )
    periods = {
        "purchase_year": F.year(PURCHASED),
        "purchase_month": month_number(PURCHASED),
        "purchase_day": to_date(PURCHASED),
        "purchase_date_key": date_key(PURCHASED),
    }
    return orders.withColumns({**periods, **delivery_measures()})


def item_rows(sources: Sources, wanted: Collection[str] = ()) -> DataFrame:
    """The items with `units`, `item_total_value` and at least the wanted item-level columns."""
    items = with_salt_seed(sources["order_items"])
    if "known_seller_id" in wanted:
        known = seller_ids(sources).withColumn("known_seller_id", col("seller_id"))
        items = lookup_join(
            items, known, "seller_id", sources.hot_keys("order_items", "seller_id")
        )
    if "seller_state" in wanted:
        states = keep_first(sources["sellers"], "seller_id", "seller_state")
        items = lookup_join(
            items, states, "seller_id", sources.hot_keys("order_items", "seller_id")
        )
    if "category" in wanted:
        bestsellers = sources.hot_keys("order_items", "product_id")
        items = lookup_join(
            items, _product_categories(sources), "product_id", bestsellers
        )
    return items.withColumns(
        {"units": expr("1L"), "item_total_value": item_total_value()}
    )


def seller_ids(sources: Sources) -> DataFrame:
    """The `seller_id` of each seller known from the marketplace or a deal."""
    listed, won = (
        sources[name].select("seller_id") for name in ("sellers", "closed_deals")
    )
    return listed.union(won).distinct()


def join_items_with_orders(
    sources: Sources, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Join frames derived from the items and from the orders."""
    return skew_join(items, orders, "order_id", *_hot_orders(sources))


def order_census(sources: Sources, *also: str) -> DataFrame:
    """Each order `id` with its rows in the orders, the items and `also` in other sources.

    Its sales are its `size`, which has a `running` total. The counts are written, so that finding
    hot orders, numbering sales and checking ids can share one shuffle.
    """
    counts = sources.rows_per_id("order_id", ["orders", "order_items", *also])
    size = expr("if(id IS NULL, 0, orders * order_items)")
    return add_cumulative_sizes(counts.withColumn("size", size))


def find_hot_order_ids(
    sources: Sources, census: DataFrame | None = None
) -> HotJoinKeys:
    """The order ids whose sales are too many for one task, from the `order_census` if given."""
    hot_items, hot_orders = _hot_orders(sources)
    counts = None if census is None else census.select("id", "order_items", "orders")
    return hot_items.paired_with(hot_orders, counts)


def allocate_payments(sources: Sources, sold: DataFrame) -> DataFrame:
    """Add `allocated_payment_value`: each sale's share of what was paid for its order.

    `sold` holds all single sales of `sources`. Shares follow `item_total_value` and are not
    rounded. An order that is not worth more than 0 has no shares.
    """
    hot = find_hot_order_ids(sources)
    subtotals = sales(sources, "item_total_value") if hot.loads else None
    rows = with_group_total(
        sold, "order_id", "item_total_value", "order_value", hot, subtotals=subtotals
    )
    share = expr(
        "double(payment_value_total) * double(item_total_value) / double(order_value)"
    )
    allocated = when(col("order_value") > 0, share)
    return rows.withColumn("allocated_payment_value", allocated).drop("order_value")


def _with_customers(sources: Sources, orders: DataFrame, wanted: set[str]) -> DataFrame:
    """Add the wanted columns of each account's first row, and `customer_ref` if it has one."""
    customers = sources["customers"]
    attributes = [
        name for name in customers.columns if name in wanted - {"customer_id"}
    ]
    if attributes:
        accounts = keep_first(customers, "customer_id", *attributes)
    else:
        accounts = customers.select("customer_id").distinct()
    accounts = accounts.withColumn("customer_ref", col("customer_id"))
    return lookup_join(
        orders, accounts, "customer_id", sources.hot_keys("orders", "customer_id")
    )


def _product_categories(sources: Sources) -> DataFrame:
    """Each product's `category`: in English where possible, null if it has none."""
    cleaned = clean_label(CATEGORY)
    products = keep_first(sources["products"], "product_id", CATEGORY).withColumn(
        CATEGORY, cleaned
    )
    crowded = HotKeys(sources["products"], cleaned)
    categories = members.categories(sources)
    if crowded.possible:
        # With its real size known, a short list is broadcast and the products stay where they are.
        categories = materialize(categories)
    named = lookup_join(products, categories, CATEGORY, crowded)
    return named.select("product_id", col(ENGLISH_CATEGORY).alias("category"))


def _hot_orders(sources: Sources) -> tuple[HotKeys, HotKeys]:
    return sources.hot_keys("order_items", "order_id"), sources.hot_keys(
        "orders", "order_id"
    )
