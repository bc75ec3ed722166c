"""Queries that replay a table through a streaming job in micro-batches and return its output."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.models.decisions import demand_networks
from bidlens.models.scoring import PRICE_TARGET
from bidlens.models.store import ModelStore
from bidlens.schema import LOG_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA
from bidlens.sources.event_log import LOG_PARTITION_COLUMNS
from bidlens.sources.messages import MESSAGE_KEY
from bidlens.sources.tables import EVENTS, MESSAGES, REQUESTS, read_networks, table_path
from bidlens.sources.workspace import work_folder
from bidlens.streaming import landing, serving, summaries, tables
from bidlens.streaming.control import replay_table, wait_for


def land_auction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid messages into day and hour partitions and quarantine invalid ones."""
    output, checkpoint = _new_stream_dirs(spark)
    log_dir = f"{output}/log"
    quarantine_dir = f"{output}/quarantine"
    messages = _replay_messages(spark, data_dir)
    wait_for(landing.start_landing(messages, log_dir, quarantine_dir, checkpoint))
    fields = ["sessionId", "eventType", "eventTimestamp", "city", "winBid"]
    landed = landing.read_landed(spark, log_dir)
    return landed.selectExpr(
        *MESSAGE_KEY, *LOG_PARTITION_COLUMNS, *fields, "array_size(bids) AS bidCount"
    )


def stream_flat_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the deduplicated flat bid table from the event stream."""
    output, checkpoint = _new_stream_dirs(spark)
    wait_for(
        tables.start_flat_bids(_replay_events(spark, data_dir), output, checkpoint)
    )
    return tables.flat_bid_table(spark, output).read()


def stream_win_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join auction wins in the event stream to impressions within the following hour."""
    output, checkpoint = _new_stream_dirs(spark)
    wait_for(
        tables.start_win_impressions(
            _replay_events(spark, data_dir), output, checkpoint
        )
    )
    matches = tables.match_table(spark, output).read()
    return matches.select(
        "sessionId", "eventTimestamp", "adNetworkId", "winBid", "delayMs"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily fill rate and winning price from the message stream."""
    output, checkpoint = _new_stream_dirs(spark)
    wait_for(
        summaries.start_daily_revenue(
            _replay_messages(spark, data_dir), output, checkpoint
        )
    )
    return summaries.summary_table(spark, output, summaries.DAILY_REVENUE_SCHEMA).read()


def stream_network_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bids, timeouts and prices by network and hour from the event stream."""
    output, checkpoint = _new_stream_dirs(spark)
    wait_for(
        summaries.start_network_hours(
            _replay_events(spark, data_dir), output, checkpoint
        )
    )
    return summaries.summary_table(spark, output, summaries.NETWORK_HOUR_SCHEMA).read()


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current price model's error per day and network from the message stream."""
    output, checkpoint = _new_stream_dirs(spark)
    model = ModelStore(spark, data_dir).current(PRICE_TARGET)
    messages = _replay_messages(spark, data_dir)
    wait_for(summaries.start_prediction_error(messages, model, output, checkpoint))
    return summaries.summary_table(
        spark, output, summaries.PREDICTION_ERROR_SCHEMA
    ).read()


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming requests with a 5% exploration rate and log which networks to call."""
    output, checkpoint = _new_stream_dirs(spark)
    wait_for(
        serving.start_serving(
            *_load_serving_inputs(spark, data_dir), output, checkpoint
        )
    )
    return serving.read_decisions(spark, output)


def stream_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request with the price model that was active at its event time."""
    output, checkpoint = _new_stream_dirs(spark)
    wait_for(
        serving.start_versioned_scoring(
            *_load_serving_inputs(spark, data_dir), output, checkpoint
        )
    )
    return serving.read_versioned_scores(spark, output)


def serve_daily_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select floors and calls using the price and status models active at each request's time."""
    output, checkpoint = _new_stream_dirs(spark)
    wait_for(
        serving.start_call_planning(
            *_load_serving_inputs(spark, data_dir), output, checkpoint
        )
    )
    return serving.read_planned_calls(spark, output)


def _new_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    work_dir = work_folder(spark, "stream")
    return f"{work_dir}/output", f"{work_dir}/checkpoint"


def _replay_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, EVENTS), LOG_SCHEMA)


def _replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, MESSAGES), MESSAGE_SCHEMA)


def _load_serving_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ModelStore, list[int]]:
    requests = replay_table(spark, table_path(data_dir, REQUESTS), REQUEST_SCHEMA)
    return (
        requests,
        ModelStore(spark, data_dir),
        demand_networks(read_networks(spark, data_dir)),
    )
