"""Semi and anti joins on an id list, using a Bloom filter to avoid shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from martwright.operators.sizing import is_small

# The Bloom filter has at most 2**18 64-bit words, regardless of the number of ids.
_WORD_BITS = 18


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the rows that match `ids`, or drop them if `how` is 'left_anti'. Matching is null-safe.

    `ids` has one column, with the name and type of a column of `rows`. If both sides are too large
    to broadcast, a Bloom filter of the ids is broadcast instead. It passes every matching row plus
    some false positives, and only those rows are shuffled for the exact join.
    """
    key, id_col = col(ids.columns[0]), col("_id")
    ids = ids.toDF("_id")
    if is_small(ids) or is_small(rows):
        return rows.join(ids, key.eqNullSafe(id_col), how)

    ids_by_word = ids.groupBy(_word(id_col).alias("_word"))
    bloom_filter = broadcast(ids_by_word.agg(bit_or(_bits(id_col)).alias("_bits")))
    might_contain = (col("_word") == _word(key)) & (
        col("_bits").bitwiseAND(_bits(key)) == _bits(key)
    )
    joined = rows.join(bloom_filter, might_contain, "left_semi").join(
        ids, key.eqNullSafe(id_col), how
    )
    return (
        joined
        if how == "left_semi"
        else joined.union(rows.join(bloom_filter, might_contain, "left_anti"))
    )


def _word(value: Column) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - _WORD_BITS)


def _bits(value: Column) -> Column:
    positions = (
        shiftright(xxhash64(value), shift).bitwiseAND(63).cast("int")
        for shift in (0, 6)
    )
    first_mask, second_mask = (
        call_function("shiftleft", expr("1L"), pos) for pos in positions
    )
    return first_mask.bitwiseOR(second_mask)
