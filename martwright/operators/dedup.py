"""Deduplication by business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct


def keep_first(
    df: DataFrame, key: str, *columns: str, order_by: str = "line_no"
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the lowest `order_by`. Null keys form one group.

    `order_by` must be unique and non-null. All columns are kept unless `columns` is given. Partial
    aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    value_cols = columns or [name for name in df.columns if name != key]
    first_row = min_by(struct(*value_cols), order_by).alias("first")
    return df.groupBy(key).agg(first_row).select(key, "first.*")
