"""Inspect query plans and settings without running a job. PySpark has no public API for this."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def is_small(frame: DataFrame) -> bool:
    """Return whether the optimiser's size estimate is within the broadcast join threshold."""
    estimated_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_plain_scan(frame: DataFrame) -> bool:
    """Return whether the DataFrame is a file scan with no transformations."""
    return frame._jdf.queryExecution().analyzed().children().isEmpty() and bool(
        frame.inputFiles()
    )


def is_parquet_scan(frame: DataFrame) -> bool:
    """Return whether the plan only filters and projects Parquet files, so it has row indexes."""
    plan = frame._jdf.queryExecution().analyzed()
    metadata_cols = plan.metadataOutput()
    types = [
        metadata_cols.apply(index).dataType().catalogString()
        for index in range(metadata_cols.size())
    ]
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty() and any("row_index" in dtype for dtype in types)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()
