"""Tests for shuffle volume and output size in data preparation. The long labels are synthetic."""

import pytest
from pyspark.sql import functions as F

from bidlens.operators import bids
from bidlens.operators.encoding import index_categories
from bidlens.operators.sampling import shuffle_rows
from bidlens.operators.vocabulary import Vocabulary
from bidlens.plans.training import clean_priced_bids
from bidlens.queries import encoding, preparation, profiling
from bidlens.schema import LOG_SCHEMA
from bidlens.sources.tables import EVENTS, read_events, table_path
from tests.builders import bid, event, frame, edge_case_events
from tests.comparison import assert_same_rows
from tests.shuffles import shuffled_bytes

RANDOM_PAYLOAD_SQL = (
    "array_join(transform(sequence(1, 32), part -> md5(concat(part, '-', {}))), '')"
)


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Write an event log with one file per core and 2% duplicate requests."""
    data_dir = tmp_path_factory.mktemp("log")
    num_files = spark.sparkContext.defaultParallelism
    base_df = frame(
        spark, [event(bids=[bid(n, 1.5, "LostOnPrice") for n in (2, 3)])], LOG_SCHEMA
    )
    auction_id_sql = f"(id % {490 * num_files})"
    column_exprs = {
        "sessionId": auction_id_sql,
        "eventTimestamp": f"eventTimestamp - 60000 * {auction_id_sql}",
        "city": RANDOM_PAYLOAD_SQL.format(f"pmod(hash({auction_id_sql}), 30)"),
    }
    replicated_df = spark.range(0, 500 * num_files, numPartitions=num_files).crossJoin(
        F.broadcast(base_df)
    )
    events_df = replicated_df.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )
    events_df.drop("id").write.parquet(table_path(str(data_dir), EVENTS))
    return str(data_dir)


@pytest.fixture(scope="module")
def shuffled_share(spark, many_files):
    """Return a function giving a query's shuffle bytes relative to shuffling every request once."""
    baseline_bytes = shuffled_bytes(
        spark, lambda: bids.all_bids(read_events(spark, many_files))
    )
    return (
        lambda query: shuffled_bytes(spark, lambda: query(spark, many_files))
        / baseline_bytes
    )


@pytest.fixture(scope="module")
def odd_log(spark):
    """Build edge cases, events identical after cleaning, and a unique event with duplicate bids."""
    null_values = (None, "", "None")
    bid_list = [bid(1, 2.0, "Won"), bid(2, None, "NoBid")]
    duplicates = [
        event(sessionId=20, deviceId=value, networkInstancePlacementId=7)
        for value in null_values
    ]
    unique_event = event(sessionId=21, deviceId="lone", bids=bid_list * 2)
    df = frame(spark, [*edge_case_events(), *duplicates, unique_event], LOG_SCHEMA)
    return df.repartition(spark.sparkContext.defaultParallelism)


def test_random_ordering_limits_shuffle_bytes_for_wide_rows(spark):
    context_sql = f"{RANDOM_PAYLOAD_SQL.format('id div 8')} AS context"
    df = spark.range(0, 8000, numPartitions=4).selectExpr("id", context_sql)
    assert shuffled_bytes(spark, lambda: shuffle_rows(df)) < 3_000_000


def test_repeated_context_does_not_inflate_csv_size(
    spark, many_files, tmp_path, monkeypatch
):
    monkeypatch.setattr(preparation, "work_folder", lambda *_: str(tmp_path))
    actual = preparation.bids_csv_round_trip(spark, many_files).toArrow()
    assert_same_rows(actual, preparation.all_bids(spark, many_files))
    assert sum(
        path.stat().st_size for path in tmp_path.glob("bids/part-*")
    ) < 400 * len(actual)


def test_auction_bids_shuffles_only_duplicate_auctions(odd_log, shuffled_share):
    assert shuffled_share(preparation.auction_bids) < 0.25
    assert_same_rows(
        bids.auction_bids(odd_log, rescan=True), bids.auction_bids(odd_log)
    )


def test_train_test_split_shuffles_only_candidate_duplicates(odd_log, shuffled_share):
    assert shuffled_share(preparation.train_test_split) < 0.25
    assert_same_rows(bids.all_bids(odd_log, rescan=True), bids.all_bids(odd_log))


def test_vocabulary_comparison_avoids_full_shuffle(shuffled_share):
    assert shuffled_share(encoding.vocabulary_day_changes) < 1


def test_indexing_three_large_vocabularies_shuffles_rows_once(spark):
    features = ["device", "latitude", "longitude"]
    label_exprs = (f"string(1000 + id) AS {name}" for name in features)
    df = spark.range(2000).selectExpr(
        "id", f"{RANDOM_PAYLOAD_SQL.format('id')} AS context", *label_exprs
    )
    vocabulary = Vocabulary.fit(df, features)
    indexed_df = index_categories(df, vocabulary, features, broadcast_bytes=0)
    assert shuffled_bytes(spark, lambda: indexed_df) < 3_500_000
    assert (
        indexed_df.filter("id = deviceI AND id = latitudeI AND id = longitudeI").count()
        == 2000
    )


def test_stage_counts_avoid_full_shuffle(shuffled_share):
    assert shuffled_share(preparation.stage_views) < 0.6


def test_outlier_removal_avoids_full_shuffle(shuffled_share):
    assert shuffled_share(profiling.remove_outliers) < 0.6
    assert shuffled_share(lambda *args: clean_priced_bids(read_events(*args))) < 0.25


def test_category_vocabulary_aggregates_before_shuffle(shuffled_share):
    assert shuffled_share(encoding.category_vocabulary) < 0.6


def test_capped_vocabulary_aggregates_before_shuffle(shuffled_share):
    assert shuffled_share(encoding.capped_vocabulary) < 0.6
