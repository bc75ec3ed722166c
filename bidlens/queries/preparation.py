"""Queries that flatten the raw log into bids, then label and split them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import bids, requests, sampling
from bidlens.plans.stages import count_stages, register_stage_views
from bidlens.queries.inputs import (
    RUN_DATE,
    load_flat_bids,
    prepare_partitioned_log,
    load_responses,
)
from bidlens.schema import (
    EVENT_IDENTITY,
    FLAT_BID_SCHEMA,
    NETWORK,
    PRICE,
    STATUS,
    TIME_FEATURES,
)
from bidlens.sources import event_log
from bidlens.sources.files import read_csv, materialize_parquet, write_csv
from bidlens.sources.tables import read_events
from bidlens.sources.workspace import work_folder


def scan_recent_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 1
) -> DataFrame:
    """Read events from the partitions of the ``days`` full days before ``run_date``."""
    events = event_log.scan_recent_days(
        spark, prepare_partitioned_log(spark, data_dir), run_date, days
    )
    return events.selectExpr(
        "day", "hour", *EVENT_IDENTITY, "array_size(bids) AS bidCount"
    )


def ad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return server-side ad requests with their event time and calendar features."""
    request_events = requests.ad_requests(read_events(spark, data_dir))
    return request_events.select(
        "sessionId", "eventTimestamp", "dateTime", "eventDay", *TIME_FEATURES
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 36 context features of each ad request."""
    return requests.request_features(read_events(spark, data_dir))


def winning_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat bid per auction winner, excluding mediation."""
    return bids.winning_bids(read_events(spark, data_dir))


def explode_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the bids array into one row per network response, keeping auctions with none."""
    return bids.explode_bids(read_events(spark, data_dir))


def eligible_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw responses that qualify as flat bids, with their auction and array position."""
    return bids.eligible_bids(explode_bids(spark, data_dir))


def losing_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat bid per listed response, excluding mediation networks and skipped calls."""
    return bids.losing_bids(read_events(spark, data_dir))


def all_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core table of deduplicated winning and losing bids with their request context."""
    return load_flat_bids(spark, data_dir)


def auction_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat bids with auction ID and event day, for use in reports and splits."""
    return load_responses(spark, data_dir)


def labelled_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete flat bids with price as the label column."""
    return bids.labelled_bids(load_flat_bids(spark, data_dir))


def stage_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each preparation stage as a view and count its rows."""
    return count_stages(spark, register_stage_views(read_events(spark, data_dir)))


def bids_csv_round_trip(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Write the flat bids to CSV and read them back losslessly.

    The request context repeats on every row, so output is gzipped unless ``single_file`` is set.
    """
    csv_dir = f"{work_folder(spark, 'csv')}/bids"
    write_csv(
        load_flat_bids(spark, data_dir), csv_dir, single_file, gzip=not single_file
    )
    return read_csv(spark, csv_dir, FLAT_BID_SCHEMA)


def sample_traffic(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = sampling.SEED
) -> DataFrame:
    """Write a sample of whole auctions and return total and sampled event counts per auction."""
    events = read_events(spark, data_dir)
    sample_dir = f"{work_folder(spark, 'sample')}/events"
    sample = materialize_parquet(
        sampling.sample_traffic(events, fraction, seed), sample_dir
    )
    source_events = events.selectExpr("sessionId", "false AS kept")
    combined = source_events.union(sample.selectExpr("sessionId", "true AS kept"))
    return combined.groupBy("sessionId").agg(
        F.expr("count_if(NOT kept) AS events"),
        sampling.in_traffic_sample(fraction, seed).alias("sampled"),
        F.expr("count_if(kept) AS keptEvents"),
    )


def auction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bids into train, validation and test sets, keeping each auction in a single set."""
    responses = load_responses(
        spark, data_dir, "sessionId", "eventDay", NETWORK, PRICE, STATUS
    )
    return sampling.auction_split(responses)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flat bids by row: 30% for testing, and 20% of the rest for validation."""
    return sampling.validation_holdout(
        sampling.train_test_split(load_flat_bids(spark, data_dir))
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the flat bids deterministically and distribute them evenly across 100 shards."""
    return sampling.shuffle_rows(load_flat_bids(spark, data_dir))


def head_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of ten labelled bids for smoke testing a model."""
    return sampling.head_batch(labelled_bids(spark, data_dir))
