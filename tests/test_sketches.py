"""Tests that approximate statistics match exact results within their error bounds."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.operators.sketches import window_vocabulary_sizes
from bidlens.queries import encoding, profiling
from bidlens.queries.sql import duckdb_sql
from bidlens.schema import CATEGORY_COLUMNS, LOG_SCHEMA, NETWORK, PRICE
from tests.builders import event, frame
from tests.comparison import assert_same_rows, duckdb_result, collect_rows


def assert_quartiles_within(row, values, relative_error):
    values = np.array(values)
    for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
        assert (values < row[name]).sum() <= (quantile + relative_error) * len(
            values
        ) + 1
        assert (values <= row[name]).sum() >= (quantile - relative_error) * len(
            values
        ) - 1


def test_approximate_summary_statistics(spark, odd_dir):
    approx = profiling.describe_features_approx(spark, odd_dir).toArrow()
    exact = duckdb_result(duckdb_sql("describe_features"), odd_dir)
    quartiles = ["p25", "p50", "p75"]
    assert_same_rows(approx.drop_columns(quartiles), exact.drop_columns(quartiles))
    labelled_bids = duckdb_result(duckdb_sql("labelled_bids"), odd_dir)
    for row in approx.to_pylist():
        assert_quartiles_within(row, labelled_bids[row["feature"]], 0.001)


def test_approximate_iqr_fences_report_exact_outlier_counts(spark, odd_dir):
    prices = defaultdict(list)
    for row in duckdb_result(duckdb_sql("auction_bids"), odd_dir).to_pylist():
        if row[PRICE] is not None:
            prices[row[NETWORK], row["adFormat"]].append(row[PRICE])

    fences = profiling.network_price_fences_approx(spark, odd_dir).collect()
    assert len(fences) == len(prices)
    for row in fences:
        group_prices, margin = prices[row[NETWORK], row.adFormat], 1.5 * (
            row.p75 - row.p25
        )
        assert_quartiles_within(row, group_prices, 0.001)
        assert (row.lowFence, row.highFence) == (row.p25 - margin, row.p75 + margin)
        outlier_count = sum(
            not row.lowFence <= price <= row.highFence for price in group_prices
        )
        assert (row.pricedRows, row.outliers) == (len(group_prices), outlier_count)


def test_frequent_labels_include_heavy_hitters_and_exclude_rare_labels(spark, odd_dir):
    vocabulary = collect_rows(duckdb_result(duckdb_sql("category_vocabulary"), odd_dir))
    exact_counts = {
        (feature, label): frequency for feature, label, frequency, _ in vocabulary
    }
    total = len(duckdb_result(duckdb_sql("all_bids"), odd_dir))

    actual = collect_rows(encoding.frequent_labels_approx(spark, odd_dir))
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= {
        r[:2] for r in actual
    }
    for feature, label, frequency, row_count in actual:
        assert row_count == total
        assert exact_counts[feature, label] >= 0.005 * total
        assert abs(frequency - exact_counts[feature, label]) <= 0.001 * total


def test_label_sketch_merge_avoids_single_partition(spark, small_dir):
    plan = (
        encoding.frequent_labels_approx(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "SinglePartition" not in plan.toString()


def test_window_vocabulary_size_is_exact_at_low_cardinality(spark, odd_dir):
    bids = duckdb_result(duckdb_sql("flat_responses"), odd_dir).to_pylist()
    expected = []
    for (day,) in collect_rows(
        duckdb_result("SELECT DISTINCT day FROM auction_events", odd_dir)
    ):
        window = [row for row in bids if 0 <= (day - row["day"]).days < 14]
        for name in CATEGORY_COLUMNS:
            expected.append(
                (day + timedelta(1), name, len({row[name] for row in window} - {None}))
            )
    assert_same_rows(encoding.window_vocabulary_size_approx(spark, odd_dir), expected)


def test_large_vocabulary_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    device_ids = F.explode(F.sequence(F.lit(1), F.lit(60_000)).cast("array<string>"))
    events_df = frame(spark, [event()], LOG_SCHEMA).withColumn("deviceId", device_ids)

    def estimate_cardinality(df):
        return window_vocabulary_sizes(df, 14, ["actualDeviceId"]).first().labels

    cardinality = estimate_cardinality(events_df)
    assert cardinality == pytest.approx(60_000, rel=0.03)
    assert (
        estimate_cardinality(events_df.union(events_df).repartition(5)) == cardinality
    )
