"""Streaming sinks that insert rows idempotently, tolerating duplicate and late-arriving events."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidlens.codes import IMPRESSION
from bidlens.functions.times import BID_MINUTE_SQL, EVENT_MINUTE_SQL, MINUTE_MS
from bidlens.operators.bids import flat_responses
from bidlens.operators.joins import prefilter_stored_rows
from bidlens.operators.requests import event_day_column
from bidlens.operators.revenue import (
    IMPRESSION_WINDOW_MS,
    OUTCOME_SCHEMA,
    match_impressions,
    request_outcomes,
)
from bidlens.operators.sampling import AUCTION_KEY
from bidlens.schema import CONTEXT_CATEGORIES, FLAT_BID_SCHEMA, LONG, extend_schema
from bidlens.sources.partitioned import PartitionedTable
from bidlens.sources.workspace import cached
from bidlens.streaming.control import start


def flat_bid_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the deduplicated flat bid table.

    Rows have no date column, so it is partitioned by month and day, which duplicates always share.
    """
    layout = ("month", "dayOfMonth"), BID_MINUTE_SQL, CONTEXT_CATEGORIES
    return PartitionedTable(spark, path, FLAT_BID_SCHEMA, *layout)


def match_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the match table, with one row per won auction and subsequent impression."""
    schema = extend_schema(OUTCOME_SCHEMA, delayMs=LONG)
    return PartitionedTable(
        spark, f"{output_dir}/matches", schema, ("eventDay",), EVENT_MINUTE_SQL
    )


def start_flat_bids(
    events: DataFrame, table_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that flattens bids and inserts new rows into `flat_bid_table`."""
    table = flat_bid_table(events.sparkSession, table_dir)
    responses = flat_responses(events).writeStream
    writer = responses.foreachBatch(lambda batch_df, _: table.insert_missing(batch_df))
    return start(writer, checkpoint_dir, interval)


def start_win_impressions(
    events: DataFrame, output_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that joins wins to impressions and writes to `match_table`.

    Either side may arrive first or late. Both share one state table, where impressions have a null
    ``won``. Each micro-batch is joined with itself and with state rows for the same auctions
    within a one-hour window.
    """
    matches = match_table(events.sparkSession, output_dir)
    state_table = replace(matches, path=f"{output_dir}/seen", schema=OUTCOME_SCHEMA)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(_wins_and_impressions(batch_df)) as incoming_df:
            candidates_df = state_table.read_near(
                state_table.extent(_join_window_minutes(incoming_df))
            )
            state_df = prefilter_stored_rows(
                candidates_df, incoming_df, incoming_df.count(), AUCTION_KEY
            )
            new_df = incoming_df.distinct()
            with cached(state_df), cached(
                _match_incrementally(new_df, state_df)
            ) as matched_df:
                matches.insert_missing(matched_df)
            # Update state last so the lookup above only finds auctions that span micro-batches.
            state_table.insert_missing(incoming_df)

    return start(
        events.writeStream.foreachBatch(process_batch), checkpoint_dir, interval
    )


def _join_window_minutes(df: DataFrame) -> DataFrame:
    """Return an event timestamp and day for every minute in the join windows of ``df``."""
    window_ms = IMPRESSION_WINDOW_MS + MINUTE_MS
    offset = F.explode(
        F.sequence(F.lit(-window_ms), F.lit(window_ms), F.lit(MINUTE_MS))
    ).alias("shift")
    minutes = df.select(
        (F.expr(EVENT_MINUTE_SQL) * MINUTE_MS).alias("start")
    ).distinct()
    timestamps = minutes.select("start", offset).selectExpr(
        "try_add(start, shift) AS eventTimestamp"
    )
    return timestamps.select("eventTimestamp", event_day_column())


def _match_incrementally(new_df: DataFrame, state_df: DataFrame) -> DataFrame:
    return _join_wins_to_impressions(new_df, state_df.unionByName(new_df)).unionByName(
        _join_wins_to_impressions(state_df, new_df)
    )


def _join_wins_to_impressions(
    win_side_df: DataFrame, impression_side_df: DataFrame
) -> DataFrame:
    return match_impressions(
        win_side_df.filter("won"), impression_side_df.filter("won IS NULL")
    )


def _wins_and_impressions(events: DataFrame) -> DataFrame:
    joinable_df = events.dropna(subset=["sessionId", "eventTimestamp"])
    impressions = joinable_df.filter(F.col("eventType") == IMPRESSION).select(
        "sessionId", "eventTimestamp", event_day_column()
    )
    wins = request_outcomes(joinable_df).filter("won")
    return wins.unionByName(impressions, allowMissingColumns=True)
