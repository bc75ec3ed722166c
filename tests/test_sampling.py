"""Tests for sample, split and shuffle proportions, and determinism given the seed and values."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.operators import sampling
from bidlens.queries import preparation, reports
from bidlens.queries.sql import duckdb_sql
from tests.comparison import assert_same_rows, duckdb_result, collect_rows

AUCTION_COUNT = 20_000


def make_auctions_df(spark, partitions=4):
    return spark.range(0, 4 * AUCTION_COUNT, 4, partitions).toDF("sessionId")


def test_auction_split_matches_ratios_regardless_of_partitioning(spark):
    rows = collect_rows(sampling.auction_split(make_auctions_df(spark)))
    ratios = {
        name: n / AUCTION_COUNT for name, n in Counter(name for _, name in rows).items()
    }
    assert ratios == pytest.approx(
        {"train": 0.56, "validation": 0.14, "test": 0.3}, abs=0.012
    )
    assert (
        collect_rows(sampling.auction_split(make_auctions_df(spark, partitions=1)))
        == rows
    )
    assert (
        collect_rows(sampling.auction_split(make_auctions_df(spark), seed=19)) != rows
    )


def test_samples_are_nested_and_preserve_split_ratios(spark):
    sample_df = sampling.sample_traffic(make_auctions_df(spark), 0.1)
    assert set(
        collect_rows(sampling.sample_traffic(make_auctions_df(spark), 0.03))
    ) < set(collect_rows(sample_df))
    splits = [name for _, name in collect_rows(sampling.auction_split(sample_df))]
    assert len(splits) == pytest.approx(AUCTION_COUNT / 10, rel=0.07)
    assert splits.count("test") / len(splits) == pytest.approx(0.3, abs=0.04)


def test_sample_traffic_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_traffic(make_auctions_df(spark), 10)


@pytest.mark.usefixtures("unmerged_partitions")
def test_shuffle_is_uniform_uncorrelated_and_deterministic(spark):
    shuffled = sorted(collect_rows(sampling.shuffle_rows(make_auctions_df(spark))))
    shards, positions, ids = np.array(shuffled).T
    assert (
        np.abs(np.bincount(shards) - AUCTION_COUNT / 100).max()
        < 5 * (AUCTION_COUNT / 100) ** 0.5
    )
    assert (
        np.abs(np.corrcoef([shards, positions, ids])[2, :2]).max()
        < 4 / AUCTION_COUNT**0.5
    )
    reversed_df = make_auctions_df(spark, partitions=1).orderBy(F.desc("sessionId"))
    assert sorted(collect_rows(sampling.shuffle_rows(reversed_df))) == shuffled


def test_random_repartition_preserves_all_rows(spark):
    ids = [
        key
        for (key,) in collect_rows(
            sampling.repartition_randomly(make_auctions_df(spark))
        )
    ]
    assert sorted(ids) == list(range(0, 4 * AUCTION_COUNT, 4))
    assert abs(np.corrcoef(ids[:-1], ids[1:])[0, 1]) < 4 / AUCTION_COUNT**0.5


def test_rebalance_distributes_duplicates_evenly(spark):
    duplicates_df = spark.range(0, 1000, numPartitions=1).select(F.lit("same"))
    partition_sizes = Counter(
        collect_rows(
            sampling.rebalance(duplicates_df, 10).select(F.spark_partition_id())
        )
    )
    assert list(partition_sizes.values()) == [100] * 10


def test_shuffle_preserves_bids_and_assigns_contiguous_positions(spark, odd_dir):
    shuffled = collect_rows(preparation.shuffle_rows(spark, odd_dir))
    assert_same_rows(
        [row[2:] for row in shuffled], duckdb_result(duckdb_sql("all_bids"), odd_dir)
    )
    positions = defaultdict(list)
    for shard, position, *_ in shuffled:
        positions[shard].append(position)
    assert all(
        sorted(actual) == list(range(len(actual))) for actual in positions.values()
    )


def test_train_test_split_assigns_each_bid_to_one_split(spark, odd_dir):
    rows = collect_rows(preparation.train_test_split(spark, odd_dir))
    assert_same_rows(
        [row[:-1] for row in rows], duckdb_result(duckdb_sql("all_bids"), odd_dir)
    )
    ratios = {
        name: n / len(rows) for name, n in Counter(row[-1] for row in rows).items()
    }
    assert ratios == pytest.approx(
        {"train": 0.56, "validation": 0.14, "test": 0.3}, abs=0.04
    )


def test_auctions_do_not_leak_across_splits(spark, odd_dir):
    actual = preparation.auction_split(spark, odd_dir).toArrow()
    responses = duckdb_result(duckdb_sql("auction_bids"), odd_dir)
    assert_same_rows(
        actual.drop_columns("split"), responses.select(actual.column_names[:-1])
    )
    assignments = set(collect_rows(actual.select(["sessionId", "split"])))
    assert len(assignments) == len({session_id for session_id, _ in assignments})


def test_head_batch_returns_ten_labelled_bids(spark, small_dir):
    batch = set(collect_rows(preparation.head_batch(spark, small_dir)))
    assert len(batch) == 10
    assert batch < set(
        collect_rows(duckdb_result(duckdb_sql("labelled_bids"), small_dir))
    )


def test_sampled_revenue_extrapolates_from_complete_auctions(spark, odd_dir):
    sessions = collect_rows(preparation.sample_traffic(spark, odd_dir))
    assert all(
        n_sampled == (n_events if is_sampled else 0)
        for _, n_events, is_sampled, n_sampled in sessions
    )
    sampled_ids = {
        session_id for session_id, _, is_sampled, _ in sessions if is_sampled
    }

    totals = defaultdict(lambda: np.zeros(3))
    for row in duckdb_result(duckdb_sql("auction_outcomes"), odd_dir).to_pylist():
        weight = 10 * (row["sessionId"] in sampled_ids)
        totals[row["eventDay"]] += weight * np.array(
            [1, row["won"], row["winBid"] or 0]
        )
    expected = [
        (
            day,
            int(requests),
            int(wins),
            wins / requests if requests else None,
            win_bid_total,
        )
        for day, (requests, wins, win_bid_total) in totals.items()
    ]
    assert_same_rows(reports.sampled_daily_revenue(spark, odd_dir), expected)
