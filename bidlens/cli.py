"""The command line: one subcommand for each job, and ``query`` for the ready-made queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bidlens.models.decisions import demand_networks
from bidlens.models.scoring import PRICE_TARGET
from bidlens.models.store import ModelStore
from bidlens.models.training import TrainingSettings
from bidlens.plans import incremental
from bidlens.plans.daily_run import DailyRun
from bidlens.plans.scoring import run_scoring, score_logged_day
from bidlens.plans.training import (
    PREPARED_SETTINGS,
    PRICE_SETTINGS,
    run_retrain,
    run_status_training,
    run_training,
)
from bidlens.plans.transformation import PreparedFolders, run_transformation
from bidlens.queries import (
    encoding,
    jobs,
    preparation,
    profiling,
    reports,
    scoring,
    streams,
    training,
)
from bidlens.schema import (
    LOG_SCHEMA,
    MESSAGE_SCHEMA,
    NETWORK_SCHEMA,
    PRE_BID_CATEGORIES,
    REQUEST_SCHEMA,
)
from bidlens.session import build_session
from bidlens.sources.event_log import (
    LOOKBACK_DAYS,
    compact_event_log,
    read_event_log,
    scan_recent_days,
)
from bidlens.sources.files import read_parquet, write_parquet
from bidlens.sources.messages import accepted_events
from bidlens.sources.partitioned import TARGET_FILE_BYTES, PartitionedTable
from bidlens.streaming import summaries, tables
from bidlens.streaming.control import folder_stream, wait_for
from bidlens.streaming.landing import start_landing
from bidlens.streaming.serving import (
    start_call_planning,
    start_serving,
    start_versioned_scoring,
)

Arguments = argparse.Namespace

_PATH_OPTIONS = {
    "checkpoint": "the stream's checkpoint, from which it resumes",
    "data": "the folder that holds each input table as <name>.parquet",
    "log": "the raw event log, in day and hour folders",
    "messages": "the topic's messages, as Parquet files",
    "models": "the model store",
    "networks": "the table of ad networks",
    "output": "where to write",
    "path": "the folder of the table",
    "quarantine": "where to keep the messages that can't be landed",
    "requests": "the requests to score, as Parquet files",
    "test": "the prepared test files",
    "train": "the prepared train files",
}

_MAINTAINED_TABLES = {
    "flat-bids": tables.start_flat_bids,
    "network-hours": summaries.start_network_hours,
    "win-impressions": tables.start_win_impressions,
}

_OPTIONS = {
    "day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "a day folder of the log",
    },
    "drop-features": {
        "nargs": "+",
        "default": (),
        "choices": PRE_BID_CATEGORIES,
        "metavar": "FEATURE",
        "help": "category features to leave out of the price model",
    },
    "drop-outliers": {
        "action": "store_true",
        "help": "drop prices beyond the quartile fences",
    },
    "epochs": {
        "type": int,
        "default": PRICE_SETTINGS.epochs,
        "help": "epochs of the price model",
    },
    "file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "the size of a compacted file",
    },
    "first-day": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "start of the range",
    },
    "interval": {"help": "keep running at this interval, such as '5 minutes'"},
    "last-day": {
        "type": date.fromisoformat,
        "help": "end of the range; by default yesterday",
    },
    "lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days before the run date",
    },
    "run-date": {
        "type": date.fromisoformat,
        "help": "as YYYY-MM-DD; by default today, in UTC",
    },
    "table": {
        "required": True,
        "choices": _MAINTAINED_TABLES,
        "help": "the table to maintain",
    },
    "traffic-share": {
        "type": float,
        "default": 1.0,
        "help": "share of the auctions to use",
    },
    "vocabulary": {
        "help": "the prepared vocabularies; by default those beside the train files"
    },
}


def land(spark: SparkSession, args: Arguments) -> None:
    """Land topic messages in day and hour folders, once each."""
    messages = folder_stream(spark, args.messages, MESSAGE_SCHEMA)
    wait_for(
        start_landing(
            messages, args.output, args.quarantine, args.checkpoint, args.interval
        )
    )


def merge_messages(spark: SparkSession, args: Arguments) -> None:
    """Add the events of topic messages to the raw log, unless it has them."""
    messages = read_parquet(spark, args.messages, MESSAGE_SCHEMA)
    incremental.merge_into_log(accepted_events(messages), args.log)


def compact_log(spark: SparkSession, args: Arguments) -> None:
    """Join the small files of the log's days before the run date. Landing may go on meanwhile."""
    compact_event_log(spark, args.log, args.run_date, args.file_bytes)


def compact_table(spark: SparkSession, args: Arguments) -> None:
    """Join the small files of a partitioned table that a stream or a merge has been adding to."""
    table = PartitionedTable.found_at(spark, args.path)
    table.compact(table.partitions(), args.file_bytes)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Flatten each unfinished day of the log into a folder of its own."""
    events = read_event_log(spark, args.log)
    last_day = args.last_day or args.run_date - timedelta(1)
    incremental.backfill_daily_bids(events, args.output, args.first_day, last_day)


def rebuild_day(spark: SparkSession, args: Arguments) -> None:
    """Flatten one day of a backfill again, leaving the other days alone."""
    incremental.rebuild_day(read_event_log(spark, args.log), args.output, args.day)


def merge_bids(spark: SparkSession, args: Arguments) -> None:
    """Add the responses in the log's recent folders to a table stored by event day."""
    events = scan_recent_days(spark, args.log, args.run_date, args.lookback_days)
    incremental.merge_bids(events, args.output)


def transform(spark: SparkSession, args: Arguments) -> None:
    """Turn the log's recent days into encoded train and test files."""
    folders = PreparedFolders.under(args.output)
    window = (args.lookback_days, args.traffic_share)
    run_transformation(
        spark,
        args.log,
        args.run_date,
        folders,
        *window,
        drop_outliers=args.drop_outliers,
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Fit and test the price network on all features of the prepared files."""
    settings = replace(PREPARED_SETTINGS, epochs=args.epochs)
    folders = (args.train, args.test, args.models)
    run_training(spark, *folders, args.run_date, settings, args.vocabulary)


def score_day(spark: SparkSession, args: Arguments) -> None:
    """Predict the bids of one day of the log with the model that the train command saved."""
    score_logged_day(spark, args.log, args.day, args.models, args.output)


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Rebuild and publish the servable price model from the log's recent days."""
    window = (args.lookback_days, args.traffic_share)
    run_retrain(
        spark,
        args.log,
        args.run_date,
        args.models,
        *window,
        _build_price_settings(args),
    )


def retrain_status(spark: SparkSession, args: Arguments) -> None:
    """Rebuild and publish the status model from the log's recent days."""
    window = (args.lookback_days, args.traffic_share)
    run_status_training(spark, args.log, args.run_date, args.models, *window)


def score(spark: SparkSession, args: Arguments) -> None:
    """Predict for each request and demand network whether it will bid and how much."""
    run_scoring(spark, args.requests, args.networks, args.models, args.output)


def serve(spark: SparkSession, args: Arguments) -> None:
    """Log which networks to call for each arriving request, always with the latest models."""
    wait_for(
        start_serving(*_load_streaming_inputs(spark, args), *_get_sink_options(args))
    )


def serve_daily(spark: SparkSession, args: Arguments) -> None:
    """Log each arriving request's floor and calls, with the pair of models in force at its time."""
    wait_for(
        start_call_planning(
            *_load_streaming_inputs(spark, args), *_get_sink_options(args)
        )
    )


def score_stream(spark: SparkSession, args: Arguments) -> None:
    """Score arriving requests, each with the price model that was in force at its time."""
    wait_for(
        start_versioned_scoring(
            *_load_streaming_inputs(spark, args), *_get_sink_options(args)
        )
    )


def maintain(spark: SparkSession, args: Arguments) -> None:
    """Keep a table up to date as files arrive in the log."""
    events = folder_stream(spark, args.log, LOG_SCHEMA)
    wait_for(_MAINTAINED_TABLES[args.table](events, *_get_sink_options(args)))


def track_revenue(spark: SparkSession, args: Arguments) -> None:
    """Keep each day's fill rate and winning price current as messages arrive."""
    messages = folder_stream(spark, args.messages, MESSAGE_SCHEMA)
    wait_for(summaries.start_daily_revenue(messages, *_get_sink_options(args)))


def track_error(spark: SparkSession, args: Arguments) -> None:
    """Keep the current price model's error per day and network current as messages arrive."""
    model = ModelStore(spark, args.models).current(PRICE_TARGET)
    messages = folder_stream(spark, args.messages, MESSAGE_SCHEMA)
    wait_for(
        summaries.start_prediction_error(messages, model, *_get_sink_options(args))
    )


def daily_run(spark: SparkSession, args: Arguments) -> None:
    """Land, prepare, train, publish and decide, going on where a stopped run ended."""
    DailyRun(
        spark,
        args.run_date,
        message_dir=args.messages,
        log_dir=args.log,
        request_dir=args.requests,
        network_dir=args.networks,
        model_dir=args.models,
        output_dir=args.output,
        lookback_days=args.lookback_days,
        traffic_share=args.traffic_share,
        price_settings=_build_price_settings(args),
    ).run()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query, and show its first rows or store all of them."""
    result = available_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=False)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in (
            preparation,
            profiling,
            encoding,
            reports,
            scoring,
            training,
            jobs,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. The parsed ``command`` is the function to run."""
    parser = argparse.ArgumentParser(
        "bidlens", description="Bid-log analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *arguments: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = subcommands.add_parser(name, help=purpose, description=purpose)
        for argument in arguments:
            settings = _OPTIONS.get(argument) or {
                "required": True,
                "help": _PATH_OPTIONS[argument],
            }
            subparser.add_argument(f"--{argument}", **settings)
        subparser.set_defaults(command=command, run_date=datetime.now(UTC).date())
        return subparser

    window = ("log", "run-date", "lookback-days")
    modelling = ("traffic-share", "epochs", "drop-features")
    serving = ("requests", "networks", "models", "output")
    streaming = ("checkpoint", "interval")
    add(land, "messages", "output", "quarantine", *streaming)
    add(merge_messages, "messages", "log")
    add(compact_log, "log", "run-date", "file-bytes")
    add(compact_table, "path", "file-bytes")
    add(backfill, "log", "output", "first-day", "last-day")
    add(rebuild_day, "log", "output", "day")
    add(merge_bids, *window, "output")
    add(transform, *window, "output", "traffic-share", "drop-outliers")
    add(train, "train", "test", "models", "run-date", "epochs", "vocabulary")
    add(score_day, "log", "day", "models", "output")
    add(retrain, *window, "models", *modelling)
    add(retrain_status, *window, "models", "traffic-share")
    add(score, *serving)
    add(serve, *serving, *streaming)
    add(serve_daily, *serving, *streaming)
    add(score_stream, *serving, *streaming)
    add(maintain, "table", "log", "output", *streaming)
    add(track_revenue, "messages", "output", *streaming)
    add(track_error, "messages", "models", "output", *streaming)
    add(daily_run, "messages", *window, *serving, *modelling)
    querying = add(query, "data")
    names = sorted(available_queries())
    querying.add_argument("name", choices=names, metavar="NAME", help=", ".join(names))
    querying.add_argument(
        "--output", help="a new folder to store the result in, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv``, or else the process's arguments, name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bidlens").setLevel(logging.INFO)
    args.command(build_session(args.master), args)


def _load_streaming_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, ModelStore, list[int]]:
    requests = folder_stream(spark, args.requests, REQUEST_SCHEMA)
    networks = demand_networks(read_parquet(spark, args.networks, NETWORK_SCHEMA))
    return requests, ModelStore(spark, args.models), networks


def _get_sink_options(args: Arguments) -> tuple[str, str, str | None]:
    return args.output, args.checkpoint, args.interval


def _build_price_settings(args: Arguments) -> TrainingSettings:
    features = PRICE_SETTINGS.features.without(args.drop_features)
    return replace(PRICE_SETTINGS, epochs=args.epochs, features=features)
