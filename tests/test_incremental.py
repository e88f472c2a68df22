"""Tests that incremental merges are idempotent and match a full rebuild regardless of batching."""

import pytest
from pyspark.sql.functions import expr

from martwright.plans import ingest, sql
from martwright.sources.tables import Sources
from martwright.warehouse.incremental import (
    CustomerDimension,
    IncrementalOrderFact,
    IncrementalOrderTable,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    rows,
    make_source_df,
)


def make_order_file(name, day, *records):
    return {
        "file_name": name,
        "source_name": "orders",
        "received_at": f"2025-01-{day:02d}",
        "csv_text": "\n".join(["order_id,order_status", *records]),
    }


@pytest.mark.parametrize("arrivals", [[[0, 1, 2]], [[2], [1], [0], [0, 2]]])
def test_upsert_keeps_latest_record_regardless_of_merge_order(
    spark, tmp_path, arrivals
):
    files = [
        make_order_file("z.csv", 1, "known,packing", "new,placed", ",lost"),
        make_order_file("a.csv", 2, "known,shipped", "tied,", "tied,b", "tied,a"),
        make_order_file("b.csv", 2, "known,NULL"),
    ]
    existing_orders = [
        {"order_id": order_id, "order_status": "old"}
        for order_id in ("known", "known", "untouched", "untouched", None)
    ]
    order_table = IncrementalOrderTable(spark, str(tmp_path))
    order_table.start_from(make_source_df(spark, "orders", existing_orders))
    for batch in arrivals:
        order_table.merge(
            make_source_df(spark, "csv_drops", [files[index] for index in batch])
        )

    assert_same_rows(
        order_table.orders().select("order_id", "order_status", "file_name"),
        [
            ("known", None, "b.csv"),
            ("new", "placed", "z.csv"),
            ("tied", "b", "a.csv"),
            ("untouched", "old", None),
            ("untouched", "old", None),
            (None, "old", None),
        ],
    )
    assert rows(order_table.set_aside(), "file_name", "order_status") == [
        ("z.csv", "lost")
    ]


def test_upsert_of_sample_files_matches_python_reference(spark, sample_folder):
    conn = connect_duckdb(sample_folder)
    received_at = dict(
        conn.sql("SELECT file_name, received_at FROM csv_drops").fetchall()
    )
    records = sorted(
        rows(ingest.ingest_order_files(spark, sample_folder)),
        key=lambda row: (
            received_at[row[0]],
            [(value is not None, value) for value in row],
        ),
    )
    latest_by_id = {
        order[0]: (*order, name) for name, *order in records if order[0] is not None
    }
    existing_orders = conn.sql("SELECT *, NULL FROM market_orders").fetchall()
    expected = [
        *latest_by_id.values(),
        *[row for row in existing_orders if row[0] not in latest_by_id],
    ]
    assert_same_rows(ingest.order_drop_upsert(spark, sample_folder), expected)


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("cuts", [(0, 1, 1, 60, 1000), (0, 1000)])
def test_customer_merge_preserves_surrogate_keys_and_is_idempotent(
    spark, messy_folder, tmp_path, cuts
):
    customers_df = Sources.from_parquet(spark, messy_folder)["customers"]
    records = [row.asDict() for row in customers_df.orderBy("line_no").collect()]
    dimension = CustomerDimension(spark, str(tmp_path))
    expected = {}
    for start, end in zip(cuts, cuts[1:]):
        dimension.merge(make_source_df(spark, "customers", records[start:end]))
        for line_no, customer_id, *attributes in map(dict.values, records[start:end]):
            key = (
                expected[customer_id][0]
                if customer_id in expected
                else len(expected) + 1
            )
            expected[customer_id] = (key, customer_id, *attributes, line_no)
        assert_same_rows(dimension.read(), expected.values())

    dimension.merge(make_source_df(spark, "customers", records[:60]))
    assert_same_rows(dimension.read(), expected.values())


@pytest.mark.usefixtures("large_table_plans")
def test_merging_late_rows_from_every_source_matches_full_rebuild(
    spark, messy_folder, tmp_path
):
    sources = Sources.from_parquet(spark, messy_folder)
    names = ("orders", "order_items", "payments", "reviews")
    is_late = expr("hash(*) % 5 = 0")
    initial = sources.replace(
        **{name: sources[name].filter(~is_late) for name in names}
    )
    late = sources.replace(**{name: sources[name].filter(is_late) for name in names})
    fact = IncrementalOrderFact(spark, str(tmp_path))
    fact.rebuild(initial)

    columns = ", ".join(fact.read().columns)
    rebuild_sql = sql.with_shared_relations(f"SELECT {columns} FROM allocated_sale")
    first_batch = late.replace(
        **{name: late[name].limit(0) for name in ("payments", "reviews")}
    )
    second_batch = late.replace(
        **{name: late[name].limit(0) for name in ("orders", "order_items")}
    )
    merged_sources = fact.merge(initial, first_batch)
    for _ in range(2):
        fact.merge(merged_sources, second_batch)
        assert_matches_sql(fact.read(), rebuild_sql, messy_folder)
