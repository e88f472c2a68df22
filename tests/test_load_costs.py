"""Tests that a warehouse load avoids unnecessary shuffles and copies of large tables."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martwright.operators.ranking import deduplicate_with_row_number
from martwright.reports.dashboard import dashboard
from martwright.sources.tables import Sources
from martwright.warehouse.dimensions import build_dimension
from martwright.warehouse.facts import ORDER_FACT_DIMENSIONS, order_fact
from martwright.warehouse.load import load_warehouse
from martwright.warehouse.schemas import ORDER_FACT
from tests.support import assert_same_rows, make_sources, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("large_table_plans")


@pytest.fixture(scope="module")
def load(spark, messy_folder, tmp_path_factory):
    """Load a warehouse and return it with the ID columns counted during the load."""
    path = str(tmp_path_factory.mktemp("loaded"))
    original_method = Sources.rows_per_id
    with patch.object(
        Sources, "rows_per_id", autospec=True, side_effect=original_method
    ) as spy:
        warehouse = load_warehouse(Sources.from_parquet(spark, messy_folder), path)
    return warehouse, [call.args[1] for call in spy.call_args_list]


@pytest.fixture
def fact_plan(spark, load):
    dimensions = {name: load[0].table(name) for name in ORDER_FACT_DIMENSIONS}
    records = [{"order_id": "a"}, {"order_id": "b"}]
    sources = make_sources(spark, orders=records, order_items=records, payments=records)
    return get_physical_plan(order_fact(sources, dimensions))


def test_deduplicate_handles_sparse_and_negative_line_numbers(spark):
    line_numbers = [-(2**63), *range(-130, 130), *range(1000, 9000, 97), 2**63 - 1]
    records = [
        (line, None if line % 11 == 0 else str(line % 301)) for line in line_numbers
    ]
    first_line_by_key = {}
    for line, key in records:
        first_line_by_key.setdefault(key, line)
    df = spark.createDataFrame(records[::-1], "line long, key string")
    expected = [
        (row_number, *row)
        for row_number, row in enumerate(first_line_by_key.items(), 1)
    ]
    assert_same_rows(deduplicate_with_row_number(df, "number", "key", "line"), expected)


@pytest.mark.parametrize(
    "records", [[(1, "a"), (1, "a"), (2, "b")], [(1, "a"), (None, "b")]]
)
def test_deduplicate_handles_duplicate_and_null_line_numbers(spark, records):
    df = spark.createDataFrame(records, "line long, key string")
    deduplicated_df = deduplicate_with_row_number(df, "number", "key", "line")
    assert_same_rows(deduplicated_df.drop("line"), [(1, "a"), (2, "b")])


def test_customer_keys_are_assigned_without_intermediate_materialization(
    spark, messy_folder
):
    sources = Sources.from_parquet(spark, messy_folder)
    input_files = build_dimension(sources, "dim_customer").inputFiles()
    assert set(sources["customers"].inputFiles()) <= set(input_files)


def test_order_ids_are_counted_once_for_quality_checks_and_dense_keys(load):
    warehouse, counted_columns = load
    assert counted_columns.count("order_id") == 1
    keys = sorted(key for (key,) in rows(warehouse.table(ORDER_FACT), "order_item_key"))
    assert keys == list(range(1, len(keys) + 1))


def test_order_id_shuffles_do_not_partition_by_payment_type(fact_plan):
    order_shuffles = [line for line in fact_plan if "hashpartitioning(order_id" in line]
    assert order_shuffles and not any("payment_type" in line for line in order_shuffles)


def test_stored_tables_use_zstd_compression(load):
    files = [
        Path(urlparse(file).path) for file in load[0].table(ORDER_FACT).inputFiles()
    ]
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_sales_numbering_and_allocation_share_one_window_without_extra_sort(fact_plan):
    (window_index,) = [
        i for i, line in enumerate(fact_plan) if "AS order_value" in line
    ]
    assert "count(1)" in fact_plan[window_index]
    child_node = next(
        line for line in fact_plan[window_index + 1 :] if "Project" not in line
    )
    assert "SortMergeJoin" in child_node


def test_dashboard_reports_share_one_customer_join(load):
    metrics_df = dashboard(load[0], 2024, "KAV", "search_ads")
    assert not any("/dim_customer/" in file for file in metrics_df.inputFiles())
    with patch("martwright.reports.dashboard.is_small", return_value=True):
        assert_same_rows(
            metrics_df, rows(dashboard(load[0], 2024, "KAV", "search_ads"))
        )
