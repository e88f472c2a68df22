"""Check report weighting, thresholds, ties, filters and sorting against hand-computed results."""

import pytest

from martwright.quality import ids
from martwright.reports import data_quality, delivery, filters, funnel, sales
from martwright.reports.marts import SourceMart, WarehouseMart
from martwright.sources.tables import Sources
from martwright.warehouse.schemas import QUALITY_TABLE, ddl
from martwright.warehouse.store import Warehouse
from martwright.warehouse.summaries import DELIVERED, ESTIMATED_DELIVERY, PURCHASED
from tests.support import assert_same_rows, make_sources, get_physical_plan, rows


def make_source_mart(spark, **tables):
    return SourceMart(make_sources(spark, **tables))


def test_monthly_sales_weights_orders_by_item_count_and_sorts_null_dates_first(spark):
    mart = make_source_mart(
        spark,
        orders=[
            {"order_id": "three", PURCHASED: "2024-05-01"},
            {"order_id": "one", PURCHASED: "2024-05-31 23:59"},
            {"order_id": "undated"},
        ],
        order_items=[
            {"order_id": order, "price": 2}
            for order in ["three"] * 3 + ["one", "undated"]
        ],
        reviews=[
            {"order_id": "three", "review_score": 5},
            {"order_id": "one", "review_score": 1},
        ],
    )
    assert rows(sales.monthly_sales(mart)) == [
        (None, None, "0000-00", 1, 2.0, None, None, None),
        (2024, 5, "2024-05", 2, 8.0, 4.0, None, None),
    ]


def test_state_reports_require_twenty_orders_regardless_of_item_count(spark):
    states = ["enough"] * 20 + ["too few"] * 19
    dates = {
        PURCHASED: "2024-01-01",
        ESTIMATED_DELIVERY: "2024-01-02",
        DELIVERED: "2024-01-04",
    }
    mart = make_source_mart(
        spark,
        orders=[
            {"order_id": str(i), "customer_id": state, **dates}
            for i, state in enumerate(states)
        ],
        order_items=[{"order_id": str(i // 2)} for i in range(2 * len(states))],
        customers=[
            {"line_no": line_no, "customer_id": state, "customer_state": state}
            for line_no, state in enumerate(states)
        ],
    )
    assert rows(delivery.delivery_time_by_state(mart)) == [("enough", 20, 3.0)]
    assert rows(delivery.late_rate_by_state(mart)) == [("enough", 20, 100.0)]


@pytest.mark.parametrize(
    ("year", "state", "expected"),
    [
        (None, None, "abcd"),
        (2024, None, "acd"),
        (None, "KAV", "ab"),
        (2024, "KAV", "a"),
        (2024, "unknown", ""),
        (2024, "KAV' OR '1' = '1", ""),
    ],
)
def test_filters_use_exact_match_on_first_customer_record(spark, year, state, expected):
    orders = [
        ("a", "stayed", 2024),
        ("b", "stayed", 2023),
        ("c", "moved", 2024),
        ("d", None, 2024),
    ]
    mart = make_source_mart(
        spark,
        orders=[
            {
                "order_id": order,
                "customer_id": customer,
                PURCHASED: f"{purchase_year}-06-01",
            }
            for order, customer, purchase_year in orders
        ],
        order_items=[{"order_id": order} for order in "abcd"],
        customers=[
            {"line_no": 1, "customer_id": "stayed", "customer_state": "KAV"},
            {"line_no": 2, "customer_id": "moved", "customer_state": "kav"},
            {"line_no": 3, "customer_id": "moved", "customer_state": "KAV"},
            {"line_no": 4, "customer_state": "KAV"},
        ],
    )
    actual = rows(sales.slice_sales(mart, year, state), "order_id")
    assert "".join(sorted(order for (order,) in actual)) == expected


def test_funnel_kpis_return_one_row_for_origin_without_leads(spark):
    mart = make_source_mart(spark, mql=[{"mql_id": "a", "origin": "social"}])
    assert rows(funnel.funnel_kpis(mart, origin="nowhere")) == [(0, None, None, None)]


def test_conversion_by_segment_breaks_ties_by_name(spark):
    names = [f"segment {i:02d}" for i in range(16)]
    segments = ["a small one"] * 4 + names * 5
    mart = make_source_mart(
        spark,
        mql=[{"mql_id": str(i)} for i in range(len(segments))],
        closed_deals=[
            {"mql_id": str(i), "business_segment": name}
            for i, name in enumerate(segments)
        ],
    )
    expected = [(name, 5, 5, 100.0, None) for name in names[:15]]
    assert rows(funnel.conversion_by_segment(mart)) == expected


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (sales.category_performance, "revenue", True),
        (sales.top_sellers, "revenue", True),
        (sales.orders_by_state, "orders_count", True),
        (sales.payment_type_mix, "orders_count", True),
        (delivery.delivery_time_by_state, "avg_delivery_days", True),
        (delivery.late_rate_by_state, "late_rate", True),
        (delivery.lowest_rated_categories, "avg_review_score", False),
        (funnel.lead_funnel, "mql_count", True),
        (funnel.monthly_lead_conversion, "year_month", False),
    ],
)
def test_reports_are_sorted(spark, sample_folder, report, column, descending):
    actual = rows(
        report(SourceMart(Sources.from_parquet(spark, sample_folder))), column
    )
    assert len(actual) > 1
    assert actual == sorted(actual, reverse=descending)


@pytest.mark.usefixtures("large_table_plans")
def test_monthly_sales_shuffles_each_table_once_and_prunes_columns(
    spark, sample_folder, capsys
):
    sales.monthly_sales(SourceMart(Sources.from_parquet(spark, sample_folder))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert sum("order_id" in line for line in shuffles) == 3
    assert "review_comment_message" not in plan and "customer_id" not in plan


def test_quality_checks_count_rows_and_treat_null_as_an_id(spark):
    sources = make_sources(
        spark,
        orders=[{"order_id": order} for order in ("a", "a", None, None)],
        order_items=[{}],
        sellers=[{"line_no": 1, "seller_id": "y"}],
        closed_deals=[{"seller_id": seller} for seller in ("x", "x", None)],
    )
    violations = dict(rows(ids.count_violations(sources), "check_name", "value"))
    assert violations["closed_deal_sellers_not_in_marketplace_sellers"] == 3
    assert violations["duplicated_order_ids"] == 2
    assert (violations["orders_without_items"], violations["items_without_order"]) == (
        2,
        0,
    )


def test_selected_quality_areas_return_numeric_values_in_ascending_order(spark):
    mart = make_source_mart(spark, orders=[{}] * 10, reviews=[{}] * 9)
    checks_df = data_quality.area_values(mart, ["missing", "source_notes"])
    expected = [(0.0, 4), (0.0, 4), (0.0, 1), (9.0, 4), (10.0, 4)]
    assert rows(checks_df, "value_num", "checks_count") == expected


def test_quality_summary_loads_only_sources_needed_for_orphan_checks(spark):
    sources = make_sources(spark, orders=[{"order_id": "alone"}])
    loaded_tables = set()

    def load_table(name):
        loaded_tables.add(name)
        return sources[name]

    summary_df = data_quality.quality_kpis(SourceMart(Sources(spark, load_table)))
    assert rows(summary_df) == [(39, 7, 3, 4)]
    assert not loaded_tables & {"customers", "products"}


@pytest.mark.parametrize(
    ("areas", "expected"),
    [
        ([], (0, 0, 0, 0)),
        (["relationships", "relationships", "missing", "freshness"], (4, 3, 10, 1)),
    ],
)
def test_warehouse_quality_summary_counts_stored_results(
    spark, tmp_path, areas, expected
):
    warehouse = Warehouse(spark, str(tmp_path))
    check_results = [(area, f"check_{n}", "5") for n, area in enumerate(areas)]
    warehouse.write(
        QUALITY_TABLE, spark.createDataFrame(check_results, ddl(QUALITY_TABLE))
    )
    assert rows(data_quality.quality_kpis(WarehouseMart(warehouse))) == [expected]


def test_kpis_per_filter_count_distinct_orders_and_pin_partition_count(
    spark, large_table_plans
):
    mart = make_source_mart(
        spark,
        orders=[
            {"order_id": "a", "customer_id": "c", PURCHASED: "2023-05-01"},
            {"order_id": "a", "customer_id": "c", PURCHASED: "2024-05-01"},
            {"order_id": "b"},
        ],
        order_items=[
            {"order_id": "a", "seller_id": "s", "price": 10},
            {"order_id": "b", "seller_id": "stranger", "price": 1},
        ],
        payments=[{"order_id": "a", "payment_value": 7}],
        customers=[{"line_no": 1, "customer_id": "c", "customer_state": "KAV"}],
        sellers=[{"line_no": 1, "seller_id": "s"}],
    )
    kpis_df = filters.sales_kpis_for_every_filter(mart)
    assert any("REPARTITION_BY_NUM" in line for line in get_physical_plan(kpis_df))
    per_year = [
        (year, state, 10.0, 1, 1, 7.0)
        for year in (2023, 2024)
        for state in ("KAV", None)
    ]
    all_years = [(None, "KAV", 20.0, 1, 1, 7.0), (None, None, 21.0, 2, 1, 7.0)]
    assert_same_rows(kpis_df, per_year + all_years)
