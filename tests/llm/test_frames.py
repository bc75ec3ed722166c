"""Tests for the shared DataFrame helpers under data skew."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from bidlens.llm.frames import join_skewed_groups, join_salted, with_prefix_sum
from tests.comparison import assert_same_rows, collect_rows


@pytest.mark.usefixtures("unmerged_partitions")
def test_skewed_group_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id div 2) AS key")
    groups_df = (
        df.filter("key != 5").groupBy("key").agg(F.count("*").alias("n"), F.max("key"))
    )
    joined_df = join_skewed_groups(
        df, groups_df.toDF("key", "n", "fact"), ["key"], "n", ["id"]
    )
    actual = collect_rows(joined_df.select("key", "fact", F.spark_partition_id()))
    assert len(actual) == 9000
    assert all(value == (None if key == 5 else key) for key, value, _ in actual)
    assert len({partition_id for key, _, partition_id in actual if key == -1}) == 8


@pytest.mark.usefixtures("unmerged_partitions")
def test_salted_join_matches_inner_join_and_spreads_hot_key(spark):
    left_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id div 2, 7)) AS key"
    )
    right_df = spark.range(3000).selectExpr("id AS other", "id div 3 AS key")
    joined_df = join_salted(left_df, right_df, "key", ["id"])
    actual = collect_rows(
        joined_df.select("key", "id", "other", F.spark_partition_id())
    )
    assert_same_rows(
        (row[:3] for row in actual), collect_rows(left_df.join(right_df, "key"))
    )
    assert len({partition_id for key, *_, partition_id in actual if key == 0}) == 8


def test_salted_join_of_empty_input_returns_no_rows(spark):
    assert join_salted(spark.range(0), spark.range(3), "id", ["id"]).collect() == []


def test_prefix_sum_accumulates_across_range_buckets(spark):
    range_bucket = F.shiftright("id", 3)
    result_df = with_prefix_sum(
        spark.range(100), F.col("id"), [], range_bucket, ["id"], "total"
    )
    assert_same_rows(result_df, enumerate(accumulate(range(99), initial=0)))
