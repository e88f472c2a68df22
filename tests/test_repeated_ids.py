"""With duplicate keys on both sides of a join, cost scales with input rows, not their product."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martwright.plans.registry import JOBS
from martwright.sources.schemas import SOURCES
from martwright.warehouse.summaries import DELIVERED, PURCHASED, SHIPPED
from tests.support import rows

DUPLICATE_COUNT = 100_000
PAIR_COUNT = DUPLICATE_COUNT**2


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write sources with one order ID and one lead ID, each duplicated with distinct timestamps."""
    ts_expr = "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id)"
    column_exprs = {
        "order_id": "'o'",
        "mql_id": "'m'",
        "seller_id": "'s'",
        "product_id": "string(id)",
        "price": "1",
        "origin": "'search_ads'",
        **dict.fromkeys(
            [PURCHASED, SHIPPED, "shipping_limit_date", "first_contact_date"], ts_expr
        ),
        **dict.fromkeys([DELIVERED, "won_date"], f"{ts_expr} + INTERVAL 1 DAY"),
    }
    path = tmp_path_factory.mktemp("repeated")
    for name, source in SOURCES.items():
        size = (
            DUPLICATE_COUNT
            if name in ("orders", "order_items", "mql", "closed_deals")
            else 0
        )
        columns = [
            expr(column_exprs.get(field.name, "NULL"))
            .cast(field.dataType)
            .alias(field.name)
            for field in source.schema
        ]
        spark.range(0, size, 1, 1).select(*columns).write.parquet(
            f"{path}/{source.table}.parquet"
        )
    return str(path)


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("top_sellers", "revenue", PAIR_COUNT),
        ("vw_category_performance", "revenue", PAIR_COUNT),
        ("executive_kpis", "mql_count", PAIR_COUNT),
        ("shipping_lane_performance", "avg_delivery_days", 1),
        ("product_revenue_classes", "cumulative_revenue", PAIR_COUNT),
        ("seller_rolling_sales", "revenue_7d", PAIR_COUNT),
        ("seller_scorecard", "missed_limit_pct", 50 - 50 / DUPLICATE_COUNT),
        (
            "seller_activation",
            "revenue_90d",
            DUPLICATE_COUNT * (DUPLICATE_COUNT - 86_400),
        ),
        ("acquired_seller_revenue", "revenue", PAIR_COUNT),
        ("approx_sales_reach", "items_count", PAIR_COUNT),
        ("funnel_kpis", "avg_conversion_delay", 1),
        ("quality_model_rows", "value", PAIR_COUNT),
    ],
)
def test_aggregates_ten_billion_pairs_without_join_explosion(
    spark, folder, job, column, expected
):
    assert rows(JOBS[job](spark, folder).agg(F.max(column))) == [
        (pytest.approx(expected, 1e-12),)
    ]


@pytest.mark.parametrize(
    "job",
    ["sales_kpis", "sales_kpis_every_filter", "report_filter_values", "top_categories"],
)
def test_report_scans_orders_and_items_once(spark, sample_folder, job):
    plan = (
        JOBS[job](spark, sample_folder)._jdf.queryExecution().optimizedPlan().toString()
    )
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    assert [
        sum(column in scan for scan in scans) for column in (PURCHASED, "price")
    ] == [1, 1]
