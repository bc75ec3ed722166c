"""Tests that lookup tables too large for one process stay distributed across executors."""

import pytest
from pyspark.sql import functions as F

from bidlens.operators.joins import join_by_combination, join_large_dictionaries
from tests.comparison import assert_same_rows, collect_rows
from tests.shuffles import shuffled_bytes


def test_lookup_with_underestimated_size_uses_shuffled_hash_join(spark, capsys):
    df = spark.range(1000).selectExpr("id AS device")
    weights_df = spark.range(1000).selectExpr(
        "string(id) AS label", "sequence(id, 9999) AS value"
    )
    join_large_dictionaries(df, {"device": weights_df}, "Value").explain()
    assert "ShuffledHashJoin [_key" in capsys.readouterr().out


@pytest.mark.usefixtures("unmerged_partitions")
def test_join_by_combination_handles_null_unmatched_and_skewed_keys(spark):
    key_exprs = (
        "if(id % 2 = 0, 0, id) AS device",
        "if(id % 3 = 0, id % 7, NULL) AS city",
    )
    df = spark.range(0, 60_000, numPartitions=32).selectExpr(*key_exprs)
    lookup_df = spark.range(5).selectExpr("string(id) AS label", "2 * id AS value")
    joined_df = join_by_combination(
        df, {"device": lookup_df, "city": lookup_df}, "Value"
    )

    actual = collect_rows(joined_df.select("*", F.spark_partition_id()))
    value_by_label = {label: 2 * label for label in range(5)}
    expected = [(*keys, *map(value_by_label.get, keys)) for keys in collect_rows(df)]
    assert_same_rows((row[:4] for row in actual), expected)
    assert len({row[4] for row in actual if row[:2] == (0, None)}) > 4


def test_lookup_values_are_not_shuffled_with_input_rows(spark):
    key_exprs = "pmod(hash(id), 200) AS device", "pmod(hash(id), 100) AS city"
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(*key_exprs)
    value_expr = "transform(sequence(1, 250), unit -> xxhash64(id, unit)) AS value"
    lookups = dict.fromkeys(
        df.columns, spark.range(200).selectExpr("string(id) AS label", value_expr)
    )
    assert (
        shuffled_bytes(spark, lambda: join_by_combination(df, lookups, "Value"))
        < 4_000_000
    )
