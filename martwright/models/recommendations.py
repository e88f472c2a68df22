"""Product recommendations from co-purchases, popularity and review scores.

Each product has a ranked list of co-purchased products, and a best-sellers list ranks the whole
catalogue. A product's score for a buyer is its maximum across that buyer's lists. The buyer's top k
therefore lies within the first k + n entries of those lists, where n is the number of products
already bought, so the result is exact without a cross join of buyers and products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    substr,
)

from martwright.analytics.baskets import Baskets
from martwright.analytics.customers import PERSON_KEY
from martwright.functions.measures import mean_per_unit
from martwright.operators.ranking import add_row_number_per_group
from martwright.operators.skew import HotKeys, lookup_join
from martwright.sources.tables import Sources
from martwright.storage.scratch import materialize
from martwright.warehouse.sales import sales

_BEST_SELLERS_LIST = "best_sellers"
_CO_PURCHASE_PREFIX = "bought_with:"

# Default rating for unreviewed purchases, and the prior for each product's Bayesian average.
_PRIOR_RATING = 4
_PRIOR_REVIEWS = 5
# Smooths the co-purchase rate of products with few orders.
_PRIOR_ORDERS = 5
# Lists are paginated so that each buyer joins only to the pages that can affect their top k.
_PAGE_SIZE = 16


def recommend_products(sources: Sources, k: int = 5) -> DataFrame:
    """Return each buyer's top `k` catalogue products not yet purchased, with the `reason`."""
    score = coalesce(mean_per_unit("review_score_avg"), lit(_PRIOR_RATING))
    rating = greatest(least(score, lit(5)), lit(1))
    purchases = materialize(
        sales(sources, PERSON_KEY, "product_id", "review_score_avg")
        .filter(f"{PERSON_KEY} IS NOT NULL AND product_id IS NOT NULL")
        .groupBy(PERSON_KEY, "product_id")
        .agg(rating.alias("stars"))
    )
    entries = materialize(_build_ranked_lists(sources, purchases))
    requests = materialize(_build_page_requests(purchases, entries, k))
    pages = entries.withColumn("page", _page_key(expr(f"(place - 1) div {_PAGE_SIZE}")))
    candidates = (
        lookup_join(requests, pages, "page", HotKeys(requests, "page"), "inner")
        .filter("place <= depth")
        .join(purchases, [PERSON_KEY, "product_id"], "left_anti")
        .groupBy(PERSON_KEY, "product_id")
        .agg(expr("max(struct(liking * appeal AS score, list AS reason)) AS best"))
        .select(PERSON_KEY, "product_id", "best.*")
    )
    # Spark applies the rank limit in every task before the shuffle.
    rank = row_number().over(
        Window.partitionBy(PERSON_KEY).orderBy(desc("score"), "product_id")
    )
    ranked = candidates.select(
        PERSON_KEY, rank.alias("rank"), "product_id", "score", "reason"
    )
    return ranked.filter(col("rank") <= k)


def _build_ranked_lists(sources: Sources, purchases: DataFrame) -> DataFrame:
    """Rank the products in each list by purchase probability times normalised rating.

    Returns `list`, `product_id`, `place` (the rank) and `appeal` (the score).
    """
    baskets = Baskets(sources)
    co_purchases = baskets.bought_together().selectExpr(f"""stack(2,
            '{_CO_PURCHASE_PREFIX}' || product_a, product_b, shared_orders / (orders_a + {_PRIOR_ORDERS}),
            '{_CO_PURCHASE_PREFIX}' || product_b, product_a, shared_orders / (orders_b + {_PRIOR_ORDERS})
        ) AS (list, product_id, chance)""")
    best_sellers = baskets.product_orders().select(
        lit(_BEST_SELLERS_LIST),
        "product_id",
        col("orders") / max(baskets.orders_count, 1),
    )
    rating = expr(
        f"(coalesce(sum(stars), 0) + {_PRIOR_REVIEWS * _PRIOR_RATING})"
        f" / (count(stars) + {_PRIOR_REVIEWS})"
    )
    listed_products = sources["products"].select(
        "product_id", lit(True).alias("listed")
    )
    catalogue = (
        listed_products.unionByName(purchases, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(F.max("listed").alias("listed"), rating.alias("rating"))
        .filter("listed")
    )
    hot_keys = sources.hot_keys("order_items", "product_id")
    rated = lookup_join(
        co_purchases.union(best_sellers), catalogue, "product_id", hot_keys, "inner"
    )
    entries = rated.selectExpr("list", "product_id", "chance * rating / 5 AS appeal")
    return add_row_number_per_group(
        entries, "place", "list", [desc("appeal"), "product_id"]
    )


def _build_page_requests(purchases: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """Return the pages each buyer needs, with the rank limit (`depth`) and list weight (`liking`).

    The weight is the buyer's normalised rating of the list's source product, or 1 for best sellers.
    """
    depths = purchases.groupBy(PERSON_KEY).agg((count("*") + k).alias("depth"))
    buyer_lists = lookup_join(
        purchases, depths, PERSON_KEY, HotKeys(purchases, PERSON_KEY)
    ).selectExpr(PERSON_KEY, "depth", "product_id", "stars / 5 AS liking")
    source_product = substr("list", lit(len(_CO_PURCHASE_PREFIX) + 1)).alias(
        "product_id"
    )
    list_lengths = (
        entries.filter(col("list") != _BEST_SELLERS_LIST)
        .groupBy(source_product)
        .count()
    )
    list_requests = (
        lookup_join(
            buyer_lists,
            list_lengths,
            "product_id",
            HotKeys(purchases, "product_id"),
            "inner",
        )
        .selectExpr(
            PERSON_KEY,
            "least(depth, count) AS depth",
            f"'{_CO_PURCHASE_PREFIX}' || product_id AS list",
            "liking",
        )
        .union(depths.select(PERSON_KEY, "depth", lit(_BEST_SELLERS_LIST), lit(1.0)))
    )
    page_requests = list_requests.selectExpr(
        "*", f"explode(sequence(0, (depth - 1) div {_PAGE_SIZE})) AS number"
    )
    return page_requests.select(
        PERSON_KEY, "depth", "liking", _page_key(col("number")).alias("page")
    )


def _page_key(page_number: Column) -> Column:
    return concat_ws("/", page_number, "list")
