"""Input loading helpers shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators.bids import all_bids, auction_bids
from bidlens.sources.event_log import LOOKBACK_DAYS, in_lookback, write_event_log
from bidlens.sources.filesystem import glob
from bidlens.sources.tables import EVENTS, read_events, table_path
from bidlens.sources.workspace import work_folder

# Default run date for queries.
RUN_DATE = date(2024, 3, 12)


def filter_training_window(events: DataFrame, run_date: date) -> DataFrame:
    """Filter events to the day partitions in the training window for ``run_date``."""
    return events.filter(in_lookback("day", run_date, LOOKBACK_DAYS))


def load_flat_bids(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the flat bid table for the full log, optionally selecting only ``columns``."""
    return all_bids(read_events(spark, data_dir), columns=columns, rescan=True)


def load_responses(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load all distinct responses with auction ID and day, optionally selecting ``columns``."""
    return auction_bids(read_events(spark, data_dir), columns, rescan=True)


def prepare_partitioned_log(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> str:
    """Write the log partitioned by day and hour, as the jobs expect, and return its root path.

    A job with a ``run_date`` only reads the log, so it gets the source table if that is already
    partitioned, and otherwise a copy of just its training window.
    """
    events_path = table_path(data_dir, EVENTS)
    if run_date and glob(spark, events_path, "day=*"):
        return events_path
    events = read_events(spark, data_dir)
    log_dir = f"{work_folder(spark, 'log')}/events"
    write_event_log(
        filter_training_window(events, run_date) if run_date else events, log_dir
    )
    return log_dir
