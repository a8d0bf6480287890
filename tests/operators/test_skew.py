"""Skew-aware joins match plain joins and distribute rows evenly across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from snapshotlake.operators import skew
from snapshotlake.operators.narrowing import MAX_PUSHED_KEYS, WantedKeys
from snapshotlake.operators.skew import SHARD, lookup_join, many_to_many_join
from tests.support import make_df, get_physical_plan, collect_sorted


def largest_share(df):
    partition_sizes = [
        n for _, n in collect_sorted(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(spark, num_rows):
    key_expr = "CASE WHEN id % 5 > 0 THEN 0 WHEN id % 50 > 0 THEN id END AS key"
    return spark.range(num_rows).selectExpr(key_expr, "id AS number")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spread_out, small_shards, how):
    df = make_skewed_df(spread_out, 4_000)
    lookup_df = make_df(
        spread_out, "key int, name string", [(0, "a"), (0, "b"), (5, None), (None, "c")]
    )
    expected_df = df.join(lookup_df, "key", how)
    assert collect_sorted(lookup_join(df, lookup_df, ["key"], how)) == collect_sorted(
        expected_df
    )


def test_lookup_join_distributes_hot_key_across_partitions(spread_out, small_shards):
    df = make_skewed_df(spread_out, 10_000)
    lookup_df = spread_out.range(10_000).selectExpr("id AS key").distinct()
    assert largest_share(df.join(lookup_df, "key")) > 0.8
    assert largest_share(lookup_join(df, lookup_df, ["key"])) < 0.25


def test_many_to_many_join_handles_skew_on_both_sides(spread_out, small_shards):
    left_df = spread_out.range(1_000).selectExpr("IF(id < 990, 1, 2) AS key", "id AS a")
    right_df = spread_out.range(1_000).selectExpr("IF(id < 10, 1, 2) AS key", "id AS b")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert collect_sorted(joined_df) == collect_sorted(left_df.join(right_df, "key"))
    assert largest_share(joined_df) < 0.25


def test_shards_every_key_above_half_the_average_partition_size(spark, small_shards):
    df = spark.range(1_500).selectExpr("id % 15 AS key")
    assert len(skew.Sharding.of_rows(df, ["key"]).split_left) == 15


def test_lookup_join_skips_sharding_for_large_uniform_keys(spark, small_shards):
    df = spark.range(10_000).selectExpr("id % 100 AS key")
    assert SHARD not in get_physical_plan(
        lookup_join(df, df.selectExpr("key", "1 AS one"), ["key"])
    )


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full join"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def test_key_pushdown_applies_only_within_distinct_key_limit(spark):
    df = spark.range(100)
    duplicate_keys_df = spark.range(3 * MAX_PUSHED_KEYS).selectExpr("id % 3 AS id")
    assert collect_sorted(WantedKeys.of(duplicate_keys_df, "id").narrow(df, "id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted(WantedKeys.of(spark.range(0), "id").narrow(df, "id")) == []
    assert WantedKeys.of(spark.range(MAX_PUSHED_KEYS + 1), "id").narrow(df, "id") is df
