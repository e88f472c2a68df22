"""Helpers for combining DataFrames and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the columns of summaries that each have one row per `by` key. Null keys match."""
    unioned = union_all(summaries)
    metrics = [F.max(name).alias(name) for name in unioned.columns if name not in by]
    return unioned.groupBy(*by).agg(*metrics)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark jobs concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
