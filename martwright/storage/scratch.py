"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local
from martwright.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function when it exits.

    Write results elsewhere: DataFrames materialized inside the scope cannot be read afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory accessible to all executors and return its path.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    temp_dir = TemporaryFolder(spark, _get_shared_root(spark), f"martwright-{purpose}")
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return temp_dir.path


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared storage and read it back.

    The result survives executor loss, has a truncated lineage, and gives the optimizer accurate
    size statistics.
    """
    return materialize_and_clean_up(frame.sparkSession, lambda: frame)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch data."""
    output_dir = scratch_folder(spark, "table")
    with scratch_scope():
        df = build_df()
        df.write.mode("append").parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
