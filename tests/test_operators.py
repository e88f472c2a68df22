"""Check row numbering, deduplication and connected components against brute-force results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc_nulls_last, desc, lit

from martwright.operators.combine import run_concurrently, join_summaries
from martwright.operators.components import connected_components
from martwright.operators.dedup import keep_first
from martwright.operators.ranking import (
    with_row_number,
    add_row_number_per_group,
    add_running_total,
)
from tests.support import assert_same_rows, rows, make_source_df

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark, partitions):
    df = spark.range(0, 500, 1, partitions).selectExpr(
        "if(id = 9, NULL, md5(string(id))) word"
    )
    expected = sorted(word for (word,) in rows(df) if word) + [None]
    numbered_df = with_row_number(df, "key", [asc_nulls_last("word")])
    assert_same_rows(numbered_df, enumerate(expected, start=1))


def test_unordered_row_numbers_are_consecutive_with_duplicates_and_empty_partitions(
    spark,
):
    df = (
        spark.range(0, 100, 1, 10)
        .filter("id BETWEEN 25 AND 44 OR id > 89")
        .select(lit("x"))
    )
    assert_same_rows(
        with_row_number(df.toDF("x"), "key"), [(key, "x") for key in range(1, 31)]
    )


def test_row_numbers_restart_in_each_group(spark):
    df = spark.range(0, 90, 1, 4).selectExpr(
        "if(id < 80, 'big', string(id % 2)) AS team", "id"
    )
    expected = [("big", value, 80 - value) for value in range(80)]
    expected += [(str(value % 2), value, (91 - value) // 2) for value in range(80, 90)]
    assert_same_rows(
        add_row_number_per_group(df, "place", "team", [desc("id")]), expected
    )


def test_running_totals_are_exact_across_partitions(spark):
    amount_expr = "cast((id - 50) * 1234567890123.01 AS decimal(18, 2)) AS v"
    amounts_df = spark.range(0, 200, 1, 5).selectExpr(amount_expr)
    amounts = sorted((value for (value,) in rows(amounts_df)), reverse=True)
    expected = [
        (value, position, running_total, sum(amounts))
        for position, (value, running_total) in enumerate(
            zip(amounts, accumulate(amounts)), start=1
        )
    ]
    assert_same_rows(add_running_total(amounts_df, "v", [desc("v")]), expected)


def test_deduplication_keeps_first_row_without_filling_nulls_from_later_rows(spark):
    sellers_df = make_source_df(
        spark,
        "sellers",
        [
            {"line_no": 5, "seller_id": "a", "seller_state": "later"},
            {"line_no": 2, "seller_id": "a"},
            {"line_no": 4, "seller_state": "second"},
            {"line_no": 3, "seller_state": "first"},
        ],
    )
    deduplicated_df = keep_first(sellers_df, "seller_id", "seller_state")
    assert_same_rows(deduplicated_df, [("a", None), (None, "first")])


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    degenerate_edges = [(5000, 5000), (5001, None), edges[0]]
    actual = {}
    for node, component in rows(
        connected_components(spark.createDataFrame(edges + degenerate_edges))
    ):
        actual.setdefault(component, []).append(node)
    expected = {nodes for nodes in component_by_node.values() if len(nodes) > 1}
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_join_summaries_matches_null_keys(spark):
    left_df = spark.sql("VALUES (NULL, 1), ('a', 2) AS t(key, x)")
    right_df = spark.sql("VALUES (NULL, 3), ('b', 4) AS t(key, y)")
    expected = [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    assert_same_rows(join_summaries(left_df, right_df, by=["key"]), expected)


def test_run_concurrently_propagates_step_failure(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})
