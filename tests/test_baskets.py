"""Test market basket analysis against a brute-force baseline across a range of order sizes."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from martwright.analytics.baskets import Baskets
from martwright.sources.tables import Sources
from tests.support import assert_same_rows, make_sources, rows


@pytest.fixture(scope="module")
def orders():
    rng = random.Random(5)
    products = [f"p{number}" for number in range(60)]
    sizes = [40, 25, 25, 9, 8] + [rng.randint(1, 4) for _ in range(60)]
    random_orders = {
        f"o{number}": rng.sample(products, size) for number, size in enumerate(sizes)
    }
    return {
        **random_orders,
        "alone": ["loner"],
        "apart": [f"q{number}" for number in range(12)],
    }


@pytest.fixture(scope="module")
def shared(orders):
    return Counter(
        pair for products in orders.values() for pair in permutations(products, 2)
    )


def make_basket_sources(spark, orders):
    items = [
        {"order_id": order, "product_id": product}
        for order, products in orders.items()
        for product in products
    ]
    edge_case_items = [
        *items[:30],
        {"order_id": "o0"},
        {"product_id": "p0"},
        {"product_id": "p1"},
    ]
    return make_sources(spark, order_items=items + edge_case_items)


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(("large", "tile"), [(1, 3), (5, 7), (100, 1024)])
def test_frequent_pairs_are_independent_of_large_order_threshold(
    spark, orders, shared, large, tile
):
    order_counts = Counter(
        product for products in orders.values() for product in products
    )
    expected = [
        (
            a,
            b,
            count,
            order_counts[a],
            order_counts[b],
            count * len(orders) / (order_counts[a] * order_counts[b]),
        )
        for (a, b), count in shared.items()
        if a < b and count >= 2
    ]
    baskets = Baskets(make_basket_sources(spark, orders), large, tile)
    assert_same_rows(baskets.bought_together(), expected)


@pytest.mark.parametrize("plans", [None, "large_table_plans"])
def test_copurchase_rank_matches_pagerank_over_explicit_edges(
    spark, request, orders, shared, plans
):
    if plans:
        request.getfixturevalue(plans)
    graph = defaultdict(dict)
    for (a, b), count in shared.items():
        graph[a][b] = count
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(10):
        contributions = {
            product: scores[product] / sum(graph[product].values()) for product in graph
        }
        scores = {
            product: 0.15 / len(graph)
            + 0.85
            * sum(
                contributions[neighbour] * weight for neighbour, weight in edges.items()
            )
            for product, edges in graph.items()
        }

    ranked_df = Baskets(
        make_basket_sources(spark, orders), large=5, tile=7
    ).copurchase_rank()
    assert_same_rows(
        ranked_df,
        [(product, len(graph[product]), scores[product]) for product in graph],
    )


def test_huge_order_avoids_pair_explosion(spark):
    size = 100_000
    huge_order_df = spark.range(size).selectExpr(
        "'huge' AS order_id", "string(id) AS product_id"
    )
    items_df = huge_order_df.union(
        spark.sql("VALUES ('small', '1'), ('small', '2'), ('small', 'other')")
    )
    baskets = Baskets(Sources.from_frames(spark, {"order_items": items_df}))

    assert rows(baskets.bought_together()) == [("1", "2", 2, 2, 2, 1.0)]
    degree_counts_df = (
        baskets.copurchase_rank(iterations=1).groupBy("neighbours").count()
    )
    assert_same_rows(degree_counts_df, [(2, 1), (size - 1, size - 2), (size, 2)])


def test_overlapping_huge_orders_avoid_pair_explosion(spark):
    size = 100_000
    products_df = spark.range(size).selectExpr("string(id) AS product_id")
    shared_items_df = products_df.selectExpr(
        "explode(array('a', 'b')) AS order_id", "product_id"
    )
    items_df = shared_items_df.union(
        spark.sql("VALUES ('a', 'only in a'), ('b', 'only in b')")
    )
    baskets = Baskets(Sources.from_frames(spark, {"order_items": items_df}))
    ranked_df = baskets.copurchase_rank(iterations=1)
    assert_same_rows(
        ranked_df.groupBy("neighbours").count(), [(size, 2), (size + 1, size)]
    )
