"""Tests for merging late-arriving rows into a stored warehouse. All data is synthetic."""

from unittest.mock import patch

import pytest

from martwright import cli
from martwright.quality.checks import expected_quality_table
from martwright.sources.schemas import SOURCES
from martwright.storage.commits import CommitLog
from martwright.storage.table import MissingTableError
from martwright.warehouse.dimensions import DIMENSIONS
from martwright.warehouse.facts import lead_fact, order_fact
from martwright.warehouse.history import read_source_history
from martwright.warehouse.load import load_warehouse
from martwright.warehouse.merge import merge_late_rows
from martwright.warehouse.schemas import LEAD_FACT, ORDER_FACT, QUALITY_TABLE
from martwright.warehouse.store import Warehouse
from tests.support import assert_same_rows, make_sources, rows, make_source_df

DEAL_ATTRIBUTE_COLUMNS = (
    "business_segment",
    "lead_type",
    "lead_behaviour_profile",
    "sdr_id",
    "sr_id",
)
COMPLETE_DEAL_ATTRIBUTES = dict.fromkeys(DEAL_ATTRIBUTE_COLUMNS, "named")
ITEM = {"order_id": "a", "order_item_id": 1, "price": 10}
INITIAL_RECORDS = {
    "orders": [
        {"order_id": "a", "order_purchase_timestamp": "2024-03-01"},
        {
            "order_id": "b",
            "customer_id": "awaited",
            "order_purchase_timestamp": "2023-03-01",
        },
        {"order_id": "calm", "customer_id": "known"},
    ],
    "order_items": [
        *(
            {**ITEM, "product_id": product_id}
            for product_id in ("listed", "awaited", "never")
        ),
        *({**ITEM, "order_id": order_id} for order_id in ("b", "calm", "orphan")),
    ],
    "customers": [{"line_no": 70, "customer_id": "known", "customer_state": "KAV"}],
    "products": [
        {"line_no": 70, "product_id": "listed", "product_category_name": "jouets"}
    ],
    "sellers": [{"line_no": 70, "seller_id": "blank"}],
    "mql": [{"mql_id": "won"}, {"mql_id": "open"}, {"mql_id": "cold"}, {}],
    "closed_deals": [
        {**COMPLETE_DEAL_ATTRIBUTES, "mql_id": "won", "seller_id": "signed"}
    ],
}
LATE_ARRIVING_RECORDS = [
    ("products", {"product_id": "awaited", "product_category_name": "Autres"}),
    ("order_items", {**ITEM, "product_id": "never"}),
    (
        "closed_deals",
        {
            **COMPLETE_DEAL_ATTRIBUTES,
            "mql_id": "open",
            "seller_id": "z",
            "has_gtin": "first",
        },
    ),
    (
        "closed_deals",
        {**COMPLETE_DEAL_ATTRIBUTES, "mql_id": "open", "has_gtin": "another"},
    ),
    ("sellers", {"seller_id": "signed", "seller_state": "ORU"}),
    ("sellers", {"seller_id": "signed", "seller_state": "KAV"}),
    ("sellers", {"seller_id": "blank", "seller_state": "KAV"}),
    ("sellers", {"seller_id": "m", "seller_state": "KAV"}),
    ("customers", {"customer_id": "known", "customer_state": "ORU"}),
    ("customers", {"customer_id": "awaited"}),
    ("orders", {"order_id": "orphan", "order_purchase_timestamp": "2025-01-02"}),
    ("payments", {"order_id": "a", "payment_type": "card", "payment_value": 80}),
    (
        "categories",
        {"product_category_name": "jouets", "product_category_name_english": "toys"},
    ),
    ("closed_deals", {"mql_id": "stranger"}),
]


@pytest.fixture(scope="module")
def late(spark):
    records = [
        {**record, "source_name": SOURCES[name].table, "line_no": line_no}
        for line_no, (name, record) in enumerate(LATE_ARRIVING_RECORDS, 1)
    ]
    return make_source_df(spark, "late_rows", records)


@pytest.fixture(scope="module")
def path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("merged"))


@pytest.fixture(scope="module")
def states(spark, late, path, tmp_path_factory):
    """Return warehouse snapshots after the load, one merge, a failed second merge and its retry."""
    loaded = load_warehouse(
        make_sources(spark, **INITIAL_RECORDS), path, mergeable=True
    )
    after_merge = merge_late_rows(path, late.filter("line_no <= 5"))
    overlapping_df = late.filter("line_no >= 2")
    with patch.object(CommitLog, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        merge_late_rows(path, overlapping_df)
    after_failure = Warehouse.open(spark, path)
    batch_path = str(tmp_path_factory.mktemp("late") / "batch")
    overlapping_df.write.parquet(batch_path)
    assert cli.main(["merge", batch_path, path]) == 0
    after_retry = Warehouse.open(spark, path)
    return {
        "loaded": loaded,
        "first": after_merge,
        "stopped": after_failure,
        "last": after_retry,
    }


def test_failed_merge_leaves_warehouse_unchanged(states):
    assert states["stopped"].merges == states["first"].merges


def test_replayed_batch_is_noop_and_views_are_current(spark, states, late, path):
    assert merge_late_rows(path, late).merges == states["last"].merges
    assert (2025,) in rows(spark.table("vw_sales_monthly"), "year")


@pytest.mark.parametrize(
    "name, build", [(ORDER_FACT, order_fact), (LEAD_FACT, lead_fact)]
)
def test_merged_fact_matches_rebuild_and_has_dense_keys(states, name, build):
    merged = states["last"]
    fact_df = merged.table(name)
    key_column = fact_df.columns[0]
    rebuilt_df = build(
        read_source_history(merged),
        {table: merged.table(table) for table in DIMENSIONS},
    )
    expected = rows(rebuilt_df.drop(key_column))
    assert_same_rows(fact_df.drop(key_column), expected)
    assert sorted(rows(fact_df, key_column)) == [(i + 1,) for i in range(len(expected))]


def test_quality_table_matches_full_load(states):
    merged = states["last"]
    expected_df = expected_quality_table(read_source_history(merged))
    assert_same_rows(merged.table(QUALITY_TABLE), rows(expected_df))


def test_late_rows_continue_source_line_numbering(states):
    customers_df = read_source_history(states["last"])["customers"].select(
        "line_no", "customer_id"
    )
    assert_same_rows(customers_df, [(70, "known"), (71, "known"), (72, "awaited")])


def test_dimension_keys_are_stable_and_new_keys_follow_arrival_order(states):
    sellers_df = (
        states["last"]
        .table("dim_seller")
        .select("seller_key", "seller_id", "seller_state")
    )
    assert_same_rows(
        sellers_df,
        [(1, "blank", None), (2, "signed", "ORU"), (3, "z", None), (4, "m", "KAV")],
    )
    categories_df = states["last"].table("dim_product_category")
    assert_same_rows(categories_df, [(1, "jouets", "toys"), (2, "autres", "autres")])


def test_sales_differing_only_by_product_keep_their_surrogate_keys(states):
    def get_sales_by_key(state):
        fact_rows = rows(
            states[state].table(ORDER_FACT), "order_item_key", "order_id", "product_key"
        )
        return {
            key: (order_id, product_key) for key, order_id, product_key in fact_rows
        }

    before = get_sales_by_key("loaded")
    after = get_sales_by_key("last")
    changed = [(sale, after[key]) for key, sale in before.items() if after[key] != sale]
    assert changed == [(("a", None), ("a", 2))]
    assert [after[6], after[7]] == [("a", None), ("orphan", None)]


def test_first_deal_reuses_existing_lead_key(states):
    before = rows(states["loaded"].table(LEAD_FACT), "mql_id", "lead_key")
    after = rows(states["last"].table(LEAD_FACT), "mql_id", "lead_key", "has_gtin")
    assert set(before) < {(mql_id, key) for mql_id, key, _ in after}
    assert {("open", dict(before)["open"], "first"), ("open", 5, "another")} < set(
        after
    )


def test_only_changed_fact_rows_are_written(states):
    assert rows(states["first"].last_changes(ORDER_FACT), "order_id") == [("a",)] * 2
    assert rows(states["first"].last_changes(LEAD_FACT), "mql_id") == [("open",)] * 2
    assert set(rows(states["last"].last_changes(LEAD_FACT), "mql_id")) == {
        ("cold",),
        (None,),
    }


def test_order_fact_filtered_by_year_returns_updated_rows(states):
    assert rows(states["last"].order_fact(2023), "order_id", "customer_key") == [
        ("b", 2)
    ]


def test_merge_rejects_invalid_batch_and_missing_warehouse(spark, late, tmp_path):
    with pytest.raises(ValueError, match="won_date"):
        merge_late_rows(str(tmp_path), late.drop("won_date"))
    with pytest.raises(ValueError, match="needs a line_no"):
        merge_late_rows(str(tmp_path), make_source_df(spark, "late_rows", [{}]))
    with pytest.raises(MissingTableError):
        merge_late_rows(str(tmp_path), late)
