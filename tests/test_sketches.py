"""Check that sketch estimates are within their stated error bounds of the exact results."""

import math

import pytest

from martwright.analytics.sketches import frequent_products
from martwright.plans import analytics
from martwright.plans.sql import with_shared_relations
from tests.support import connect_duckdb, rows


@pytest.fixture(params=["full_folder", "messy_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_results(folder, query):
    result_rows = connect_duckdb(folder).sql(with_shared_relations(query)).fetchall()
    return {key: metrics for key, *metrics in result_rows}


def assert_frequent_item_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        product for product, count in exact_counts.items() if count >= 0.001 * total
    } <= {product for product, _, _ in estimates}
    for product, estimate, total_units in estimates:
        assert total_units == total
        assert exact_counts[product] >= 0.0005 * total
        assert abs(estimate - exact_counts[product]) <= 0.00025 * total


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    expected = query_exact_results(
        folder,
        """
        SELECT period, count(*), count(DISTINCT order_id), count(DISTINCT customer_id),
               count(DISTINCT seller_id)
        FROM (
            SELECT *, unnest([strftime(bought_at, '%Y-%m'), year(bought_at)::TEXT, 'all']) AS period
            FROM sale WHERE bought_at IS NOT NULL
        )
        GROUP BY period
        """,
    )
    actual = rows(analytics.approx_sales_reach(spark, folder))
    assert sorted(period for period, *_ in actual) == sorted(expected)
    for period, item_count, *estimates in actual:
        assert item_count == expected[period][0]
        assert estimates == pytest.approx(expected[period][1:], rel=0.05, abs=3)


def test_approx_percentiles_are_within_rank_error(spark, folder):
    expected = query_exact_results(
        folder,
        "SELECT state, list_sort(list(delivery_delay_days)) FROM order_row"
        " WHERE delivery_delay_days IS NOT NULL GROUP BY state",
    )
    actual = rows(analytics.approx_delivery_percentiles(spark, folder))
    assert len(actual) == len(expected)
    for state, count, *estimates in actual:
        (sorted_delays,) = expected[state]
        assert count == len(sorted_delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = sorted_delays[
                max(math.floor((quantile - 0.002) * count), 1) - 1
            ]
            upper_bound = sorted_delays[
                min(math.ceil((quantile + 0.002) * count) + 1, count) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_frequent_products_are_within_error_bounds(spark, folder):
    query = "SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1"
    exact_counts = dict(connect_duckdb(folder).sql(query).fetchall())
    assert_frequent_item_estimates(
        rows(analytics.approx_frequent_products(spark, folder)), exact_counts
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "if(id % 20 = 0, 'popular' || int(sqrt(id / 100)), string(id)) AS product_id"
    )
    items_df = spark.range(0, 400_000, 1, 7).selectExpr(product_expr)
    estimates = rows(frequent_products(items_df))
    assert estimates
    assert_frequent_item_estimates(
        estimates, dict(rows(items_df.groupBy("product_id").count()))
    )
