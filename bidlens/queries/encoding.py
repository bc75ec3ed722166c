"""Queries for vocabularies, one-hot encoding and feature vectors."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.concurrency import run_concurrently
from bidlens.operators import encoding, sketches, vocabulary
from bidlens.operators.bids import all_bids, flat_responses, labelled_bids
from bidlens.operators.requests import live_request_features
from bidlens.operators.sampling import ensure_parallelism
from bidlens.operators.vocabulary import Vocabulary
from bidlens.queries.inputs import RUN_DATE, load_flat_bids, filter_training_window
from bidlens.schema import CONTEXT_CATEGORIES
from bidlens.sources.event_log import LOOKBACK_DAYS
from bidlens.sources.files import materialize_parquet
from bidlens.sources.tables import read_events, read_requests
from bidlens.sources.workspace import materialize, work_folder


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency-ordered vocabulary for each of the 35 categorical columns."""
    return vocabulary.category_vocabulary(load_flat_bids(spark, data_dir))


def capped_vocabulary(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Return each column's most frequent labels and the coverage of one bucket for the rest."""
    return vocabulary.capped_vocabulary(load_flat_bids(spark, data_dir), cap)


def encode_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-hot encoded flat bids and return the active index of each stored vector."""
    bids = materialize(load_flat_bids(spark, data_dir))
    encoded = encoding.encode_bids(bids, Vocabulary.fit(bids))
    stored = materialize_parquet(encoded, f"{work_folder(spark, 'encoding')}/encoded")
    return encoding.one_hot_positions(stored)


def encode_new_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit vocabularies on the log, save and reload them, and index the incoming requests."""
    path = f"{work_folder(spark, 'encoding')}/vocabulary"
    Vocabulary.fit(load_flat_bids(spark, data_dir), CONTEXT_CATEGORIES, path)
    requests = live_request_features(read_requests(spark, data_dir))
    indexed = encoding.index_categories(
        requests, Vocabulary.load(spark, path), CONTEXT_CATEGORIES
    )
    index_columns = map(encoding.index_name, CONTEXT_CATEGORIES)
    return indexed.select("sessionId", "eventTimestamp", *index_columns)


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's position in the model's input vector."""
    return encoding.feature_layout(
        flat_responses(ensure_parallelism(read_events(spark, data_dir)))
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete bid's label and the size, indices and values of its sparse vector."""
    bids = materialize(load_flat_bids(spark, data_dir))
    assembled = encoding.assemble_features(labelled_bids(bids), Vocabulary.fit(bids))
    return assembled.select(
        "label", F.unwrap_udt("features").alias("vector")
    ).selectExpr(
        "label",
        "vector.size AS width",
        "vector.indices AS positions",
        "vector.values AS entries",
    )


def unseen_label_rates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each feature's out-of-vocabulary rate in live traffic against the training window."""
    events = ensure_parallelism(read_events(spark, data_dir))
    training_bids = flat_responses(filter_training_window(events, run_date))
    requests = live_request_features(read_requests(spark, data_dir))
    return vocabulary.unseen_label_rates(requests, training_bids)


def vocabulary_day_changes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the labels added, removed or reindexed on ``run_date`` versus the previous day."""
    events = read_events(spark, data_dir)
    windows = [
        filter_training_window(events, run_date - timedelta(days_ago))
        for days_ago in (1, 0)
    ]
    bids = [all_bids(window, rescan=True) for window in windows]
    previous, current = run_concurrently(spark, vocabulary.category_vocabulary, bids)
    return vocabulary.vocabulary_changes(previous, current)


def window_vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality for every daily training window."""
    events = ensure_parallelism(read_events(spark, data_dir))
    return sketches.window_vocabulary_sizes(events, LOOKBACK_DAYS)


def frequent_labels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that occur in at least 1% of the flat bids, such as placeholder IDs."""
    return sketches.frequent_labels_approx(load_flat_bids(spark, data_dir))
