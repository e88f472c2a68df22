"""Streaming tables stay correct regardless of arrival order, batching and restarts."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from martwright.plans import sql
from martwright.plans.registry import JOBS
from martwright.storage.commits import CommitLog
from martwright.storage.keyed_rows import HashClusteredTable
from martwright.streaming.live_table import DEDUPLICATION_SALTS, read_source_stream
from martwright.streaming.monitoring import order_quality
from tests.messy_tables import generate_messy_tables
from tests.support import add_source_file, assert_matches_sql, rows

pytestmark = pytest.mark.usefixtures("large_table_plans")

STREAMED_SOURCES = {
    "stream_monthly_sales": ["order_items"],
    "stream_payment_summary": ["payments"],
    "stream_lead_conversion": ["mql", "closed_deals"],
    "stream_order_quality": ["orders"],
    "stream_late_review_alerts": ["orders", "reviews"],
}


@pytest.mark.parametrize("job", STREAMED_SOURCES)
def test_writes_exactly_once_despite_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, job
):
    source_dir = tmp_path / "sources"
    output_dir = str(tmp_path / "live")
    tables = generate_messy_tables()
    for name in tables.keys() - STREAMED_SOURCES[job]:
        add_source_file(source_dir, name, tables[name])
    original_publish = CommitLog.publish

    def add_batch(batch_index):
        for name in STREAMED_SOURCES[job]:
            add_source_file(source_dir, name, tables[name][batch_index::3])

    def fail_before_publish(log, commit):
        raise OSError("stopped")

    def fail_after_publish(log, commit):
        original_publish(log, commit)
        raise OSError("stopped")

    add_batch(0)
    assert_matches_sql(
        JOBS[job](spark, str(source_dir), output_dir),
        sql.statement(job),
        str(source_dir),
    )

    add_batch(1)
    for failing_publish in (fail_before_publish, fail_after_publish):
        monkeypatch.setattr(CommitLog, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="stopped"):
            JOBS[job](spark, str(source_dir), output_dir)
    monkeypatch.undo()

    add_batch(2)
    assert_matches_sql(
        JOBS[job](spark, str(source_dir), output_dir),
        sql.statement(job),
        str(source_dir),
    )


def test_resume_fails_without_checkpoint(spark, tmp_path):
    add_source_file(tmp_path, "orders", [{"order_id": "a"}])
    orders = read_source_stream(spark, str(tmp_path), "orders")
    order_quality(orders, f"{tmp_path}/live").catch_up()
    shutil.copytree(tmp_path / "live" / "table", tmp_path / "copy" / "table")
    with pytest.raises(RuntimeError, match="checkpoint"):
        order_quality(orders, f"{tmp_path}/copy").catch_up()


def test_running_stream_ingests_files_in_bounded_batches(spark, tmp_path):
    add_source_file(tmp_path, "orders", [{"order_id": "a"}])
    add_source_file(tmp_path, "orders", [{"order_id": "a"}])
    orders = read_source_stream(spark, str(tmp_path), "orders", max_batch_bytes=1)
    live_table = order_quality(orders, str(tmp_path / "live"))
    query = live_table.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(live_table.read()) == [(None, 2, 1, 2)]
        assert [
            progress.batchId
            for progress in query.recentProgress
            if progress.numInputRows
        ] == [0, 1]
    finally:
        query.stop()


def test_hot_key_is_deduplicated_per_salt_before_global_deduplication(spark, tmp_path):
    add_source_file(tmp_path, "orders", [{"order_id": "hot"}] * 50_000)
    live_table = order_quality(
        read_source_stream(spark, str(tmp_path), "orders"), f"{tmp_path}/live"
    )
    query = live_table.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        state_row_counts = [
            operator.numRowsTotal for operator in query.recentProgress[0].stateOperators
        ]
    finally:
        query.stop()
    assert sorted(state_row_counts) == [1, 1, DEDUPLICATION_SALTS]
    assert rows(live_table.read()) == [(None, 50_000, 49_999, 50_000)]


def test_static_orders_are_rewritten_only_when_changed(spark, tmp_path):
    def ingest_and_count(**order_id_by_table):
        for name, order_id in order_id_by_table.items():
            add_source_file(tmp_path, name, [{"order_id": order_id}])
        totals = JOBS["stream_monthly_sales"](spark, str(tmp_path), f"{tmp_path}/live")
        return rows(totals, "items_count"), len(
            list((tmp_path / "live" / "orders").iterdir())
        )

    add_source_file(tmp_path, "customers", [])
    assert ingest_and_count(orders="a", order_items="a") == ([(1,)], 1)
    assert ingest_and_count(order_items="a") == ([(2,)], 1)
    assert ingest_and_count(orders="b", order_items="b") == ([(3,)], 2)


def test_small_key_lookup_avoids_full_scan(spark, tmp_path):
    table = HashClusteredTable(spark, str(tmp_path), "key", row_group_bytes=16_000)
    table.append(spark.range(400_000).selectExpr("string(id div 4) AS key", "id"))
    lookup_keys = spark.range(20).selectExpr("string(id) AS key")
    candidates = table.near(lookup_keys)
    assert {row.id for row in candidates.collect()} >= set(range(80))
    scan = candidates._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000
