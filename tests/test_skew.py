"""Check that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from martwright.operators.skew import HotKeys, lookup_join, skew_join, with_group_total
from tests.support import assert_same_rows, rows, settings

pytestmark = pytest.mark.usefixtures("large_table_plans")


def table(spark, num_rows, hot, value_column="value"):
    """Build a DataFrame keyed by the SQL expression `hot` on a third of its rows.

    The remaining rows have low-frequency keys, apart from a few nulls.
    """
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot} WHEN id % 101 > 0 THEN string(id div 2) END AS key"
    return spark.range(0, num_rows, 1, 24).selectExpr(key_expr, f"id AS {value_column}")


def get_largest_partition_share(df):
    sizes = [count for _, count in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot", ["'7'", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, hot, how):
    fact_df = table(spark, 600, hot)
    lookup_df = table(spark, 300, "NULL").groupBy("key").count()
    salted_df = lookup_join(fact_df, lookup_df, "key", HotKeys(fact_df, "key"), how)
    assert_same_rows(salted_df, rows(fact_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("left_hot", "right_hot"),
    [("'7'", "'7'"), ("'7'", "'8'"), ("string(id)", "'8'"), ("NULL", "NULL")],
)
def test_skew_join_matches_plain_join_with_skew_on_either_side(
    spark, left_hot, right_hot, how
):
    left = table(spark, 300, left_hot)
    right = table(spark, 90, right_hot, "other")
    salted_df = skew_join(
        left, right, "key", HotKeys(left, "key"), HotKeys(right, "key"), how
    )
    assert_same_rows(salted_df, rows(left.join(right, "key", how)))


@pytest.mark.parametrize("hot", ["'7'", "NULL"])
def test_salting_distributes_duplicate_hot_key_rows_across_partitions(spark, hot):
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        keys_df = table(spark, 60_000, hot).select("key")
        totals_df = keys_df.groupBy("key").agg(F.count("*").alias("total"))
        plain_df = keys_df.join(totals_df, "key", "left")
        salted_df = lookup_join(keys_df, totals_df, "key", HotKeys(keys_df, "key"))
        force_join_filter = "total IS NULL OR total > 0"
        assert get_largest_partition_share(plain_df.filter(force_join_filter)) > 0.33
        assert get_largest_partition_share(salted_df.filter(force_join_filter)) < 0.1


def test_lookup_join_skips_salting_without_skew(spark, capsys):
    fact_df = table(spark, 6000, "string(id)")
    lookup_join(
        fact_df, fact_df.groupBy("key").count(), "key", HotKeys(fact_df, "key")
    ).explain()
    assert "_salt" not in capsys.readouterr().out


def test_small_table_is_not_sampled(spark):
    unreadable_df = spark.range(10).select(
        raise_error("read").cast("string").alias("key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        assert HotKeys(unreadable_df, "key").loads == {}


def test_group_totals_are_correct_when_hot_key_spans_partitions(spark):
    fact_df = table(spark, 6000, "'7'").dropna()
    expected = rows(
        fact_df.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        totals_df = with_group_total(
            fact_df, "key", "value", "total", HotKeys(fact_df, "key")
        )
        assert_same_rows(totals_df, expected)
        assert get_largest_partition_share(totals_df.filter("total >= 0")) < 0.1


def round_trip_single_parquet_file(df, path):
    df.coalesce(1).sortWithinPartitions("key").write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_salting_distributes_contiguous_duplicates_from_single_file(spark, tmp_path):
    keys_df = round_trip_single_parquet_file(
        table(spark, 60_000, "'7'").select("key"), tmp_path / "copies"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        hot_keys = HotKeys(keys_df, "key")
        joined_df = lookup_join(
            keys_df, keys_df.groupBy("key").count(), "key", hot_keys, "inner"
        )
        assert get_largest_partition_share(joined_df) < 0.1
        totals_df = with_group_total(keys_df, "key", lit(1), "total", hot_keys)
        assert get_largest_partition_share(totals_df.filter("total > 0")) < 0.1


def test_skew_join_distributes_many_to_many_key_from_small_files(spark, tmp_path):
    keys_df = spark.range(200_000).selectExpr("if(id < 2000, 0, id) AS key")
    left, right = (
        round_trip_single_parquet_file(keys_df, tmp_path / side)
        for side in ("left", "right")
    )
    base_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": "10MB",
    }
    with settings(
        spark, {**base_conf, "spark.sql.adaptive.coalescePartitions.enabled": True}
    ):
        joined_df = skew_join(
            left, right, "key", HotKeys(left, "key"), HotKeys(right, "key")
        )
        assert joined_df.count() == 2000**2 + 198_000
        assert get_largest_partition_share(joined_df) < 0.1


@pytest.mark.parametrize(("copies", "hot_keys"), [(1, set()), (50, set()), (500, {0})])
def test_duplicate_key_is_hot_only_if_join_output_fills_a_partition(
    spark, copies, hot_keys
):
    keys_df = spark.range(30_000).selectExpr(f"if(id < {copies}, 0, id) AS key")
    assert (
        HotKeys(keys_df, "key").paired_with(HotKeys(keys_df, "key")).loads.keys()
        == hot_keys
    )


def test_salted_join_preserves_predicate_pushdown(spark, tmp_path, capsys):
    fact_df = round_trip_single_parquet_file(
        table(spark, 6000, "'7'"), tmp_path / "facts"
    )
    salted_df = lookup_join(
        fact_df, fact_df.groupBy("key").count(), "key", HotKeys(fact_df, "key")
    )
    salted_df.filter("value > 10").explain("formatted")
    plan = capsys.readouterr().out
    assert "_salt" in plan and "GreaterThan(value,10)" in plan
