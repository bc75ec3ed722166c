"""Data quality checks and profiling for the messages, the event log and the flat bids."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import profiling, quality, sketches
from bidlens.operators.bids import all_bids, labelled_bids, filter_priced_bids
from bidlens.plans.training import clean_priced_bids
from bidlens.queries.inputs import (
    RUN_DATE,
    load_flat_bids,
    load_responses,
    filter_training_window,
)
from bidlens.schema import (
    NETWORK,
    NUMERIC_FEATURES,
    PRICE,
    TIME_FEATURES,
    UNENCODED_COLUMNS,
)
from bidlens.sources import messages
from bidlens.sources.tables import EVENTS, read_events, read_messages, table_path
from bidlens.sources.workspace import materialize


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each message is valid for ingestion, with the rejection reason if not."""
    return messages.validate_messages(read_messages(spark, data_dir))


def validate_auction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the log's schema and count invalid and duplicate events per day partition."""
    return quality.validate_auction_log(
        spark.read.parquet(table_path(data_dir, EVENTS))
    )


def winner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each auction winner made the highest bid above the floor."""
    return quality.winner_audit(read_events(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the flat bids."""
    return profiling.missing_counts(load_flat_bids(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric features, with exact quartiles."""
    bids = labelled_bids(load_flat_bids(spark, data_dir, *UNENCODED_COLUMNS))
    return profiling.describe_features(materialize(bids.select(*NUMERIC_FEATURES)))


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the numeric features in a single pass, with approximate quartiles."""
    bids = labelled_bids(load_flat_bids(spark, data_dir, *UNENCODED_COLUMNS))
    return sketches.describe_features_approx(bids)


def standardize_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Standardize the numeric features of all labelled bids using training window statistics."""
    events = read_events(spark, data_dir)
    training_set, full_set = (
        labelled_bids(all_bids(source_events, columns=[NETWORK, *UNENCODED_COLUMNS]))
        for source_events in (filter_training_window(events, run_date), events)
    )
    features = full_set.select(NETWORK, "label", *NUMERIC_FEATURES)
    return profiling.standardize(features, profiling.fit_scaling(training_set))


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop responses whose price is outside the interquartile range (IQR) fences."""
    fences = profiling.outlier_fences(
        filter_priced_bids(load_responses(spark, data_dir, PRICE))
    )
    return load_responses(spark, data_dir).filter(~fences.exclude(F.col(PRICE)))


def network_price_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles, IQR fences and outlier counts per network and ad format."""
    prices = filter_priced_bids(
        load_responses(spark, data_dir, NETWORK, "adFormat", PRICE)
    )
    return sketches.price_fences_approx(materialize(prices))


def price_by_time_and_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices by calendar features, screen size and operating system."""
    features = [*TIME_FEATURES, "actualSize", "deviceOsInt"]
    bids = clean_priced_bids(read_events(spark, data_dir), [*features, PRICE])
    return profiling.price_by_feature(bids, features)


def feature_price_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price variance explained by each categorical column on its own."""
    return profiling.feature_price_association(
        clean_priced_bids(read_events(spark, data_dir))
    )
