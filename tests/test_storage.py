"""Check that table writes are atomic and that scratch space uses shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from martwright.operators.combine import run_concurrently
from martwright.storage import files
from martwright.storage.commits import CommitLog
from martwright.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from martwright.storage.table import MissingTableError, StoredTable
from tests.support import assert_same_rows, settings


def values(spark, rows_sql):
    return spark.sql(
        f"SELECT string(key), value FROM VALUES {rows_sql} AS t(key, value)"
    )


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key="key")
    table.replace(values(spark, "('a', 1), ('a', 2), ('b', 3), ('b', 3), (NULL, 4)"))
    table.upsert(values(spark, "('a', 5), ('c', 6), ('c', 7), (NULL, 8)"))
    table.upsert(values(spark, "('c', 9)"))
    table.append(values(spark, "('a', 10)"))

    expected = [("a", 5), ("a", 10), ("b", 3), ("b", 3), ("c", 9), (None, 4), (None, 8)]
    assert_same_rows(StoredTable(spark, str(tmp_path), key="key").read(), expected)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(0, 10, 1, 5).filter(
        assert_true(col("id") < 9, "lost").isNull()
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert table.read().count() == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(5))

    assert (snapshot_df.count(), table.read().count()) == (3, 5)
    (superseded_folder,) = CommitLog(spark, str(tmp_path)).superseded_folders()
    assert superseded_folder in snapshot_df.inputFiles()[0]


def test_batch_append_is_idempotent_even_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_changes=2)
    for batch_id in (0, 0, 1, 2, 2, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)

    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    assert len(CommitLog(spark, str(tmp_path)).current()) == 1


def test_missing_table_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingTableError, match="nothing_here"):
        StoredTable(spark, f"{tmp_path}/nothing_here").read()


def test_append_enforces_schema_but_replace_can_change_it(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.sql("SELECT 1 AS a"))
    with pytest.raises(ValueError, match="bigint"):
        table.append(spark.sql("SELECT 1L AS a"))

    StoredTable(spark, str(tmp_path)).replace(spark.sql("SELECT 'x' AS b"))
    assert table.read().first().asDict() == {"b": "x"}


def test_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        StoredTable(spark, f"{tmp_path}/sales[1]")


def test_upsert_requires_key(spark, tmp_path):
    with pytest.raises(ValueError, match="key"):
        StoredTable(spark, str(tmp_path)).upsert(spark.range(1))


def test_materialize_writes_to_checkpoint_directory(spark, tmp_path):
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_settings), settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ):
        materialized_df = materialize(spark.range(3))
    assert Path(materialized_df.inputFiles()[0]).parent.parent.name == tmp_path.name


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    outside = scratch_folder(spark, "outside")
    with scratch_scope():
        inside = run_concurrently(
            spark, {"step": lambda: scratch_folder(spark, "inside")}
        )["step"]
        assert files.exists(spark, inside)
    assert files.exists(spark, outside) and not files.exists(spark, inside)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_directory_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "table")
