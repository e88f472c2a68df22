"""Tests for exact filtering by ID sets that are too large to broadcast."""

import pytest

from martwright.operators import membership
from martwright.warehouse.store import Warehouse
from tests.support import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.mark.parametrize("word_bits", [1, 18])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_ids_is_exact_at_any_bloom_filter_saturation(
    spark, monkeypatch, how, word_bits
):
    monkeypatch.setattr(membership, "_WORD_BITS", word_bits)
    records = [(str(i % 400) if i % 50 else None, i) for i in range(800)]
    filter_ids = [None, "7", "absent", *map(str, range(0, 400, 7))]
    df = spark.createDataFrame(records, "key string, value long")
    ids_df = spark.createDataFrame([(key,) for key in filter_ids], "key string")
    expected = [
        row for row in records if (row[0] in filter_ids) == (how == "left_semi")
    ]
    assert_same_rows(membership.filter_by_ids(df, ids_df, how), expected)


def test_unchanged_rows_bypass_shuffle_via_broadcast_anti_join(spark, tmp_path):
    name = "dim_order_status"
    key_expr = "id AS order_status_key"
    loaded = Warehouse(spark, f"{tmp_path}/load")
    merged = Warehouse(spark, loaded.folder, [f"{tmp_path}/merge"])
    loaded.write(name, spark.range(1, 4).selectExpr(key_expr, "'old' AS order_status"))
    merged.write(name, spark.range(3, 5).selectExpr(key_expr, "'new' AS order_status"))

    df = merged.table(name)
    assert any(
        "BroadcastHashJoin" in line and "LeftAnti" in line
        for line in get_physical_plan(df)
    )
    assert_same_rows(df, [(1, "old"), (2, "old"), (3, "new"), (4, "new")])
