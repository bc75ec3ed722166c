"""The raw event log, stored as Parquet in ``day=YYYY-MM-DD/hour=H`` partitions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlens.schema import LOG_SCHEMA, LONG, extend_schema
from bidlens.sources.filesystem import exists
from bidlens.sources.partitioned import TARGET_FILE_BYTES, PartitionedTable

LOG_PARTITION_COLUMNS = ("day", "hour")

# Ingested events keep their topic partition and offset so they can be traced to the source message.
LANDED_SCHEMA = extend_schema(LOG_SCHEMA, topicPartition=LONG, messageOffset=LONG)

# Number of days of history used to train a daily model.
LOOKBACK_DAYS = 14


def days_before(run_date: date, days: int) -> list[date]:
    """Return the ``days`` dates before ``run_date``, oldest first."""
    if days < 1:
        raise ValueError(f"The look-back must be at least one day, not {days}")
    return [run_date - timedelta(offset) for offset in range(days, 0, -1)]


def in_lookback(column: str, run_date: date, days: int) -> Column:
    """Check whether a date column falls in the lookback window defined by `days_before`."""
    dates = days_before(run_date, days)
    return F.col(column).between(dates[0], dates[-1])


def log_table(spark: SparkSession, log_dir: str) -> PartitionedTable:
    """Return the partitioned table used for all writes to the event log."""
    return PartitionedTable(spark, log_dir, LANDED_SCHEMA, LOG_PARTITION_COLUMNS)


def write_event_log(events: DataFrame, log_dir: str) -> None:
    """Append events to a new or existing log, partitioned by ``day`` and ``hour``."""
    log_table(events.sparkSession, log_dir).append(events)


def read_event_log(
    spark: SparkSession, log_dir: str, schema: StructType = LOG_SCHEMA
) -> DataFrame:
    """Read the full event log. Filters on ``day`` and ``hour`` enable partition pruning."""
    return _day_partitioned_table(spark, log_dir, schema).read()


def scan_recent_days(
    spark: SparkSession, log_dir: str, run_date: date, days: int = 1
) -> DataFrame:
    """Read the ``days`` full days before ``run_date``, excluding ``run_date`` itself.

    Files for other days are never listed, and missing day partitions are skipped.
    """
    table = _day_partitioned_table(spark, log_dir, LOG_SCHEMA)
    return table.read(
        [table.partition_name(day) for day in days_before(run_date, days)]
    )


def list_past_partitions(
    spark: SparkSession, log_dir: str, run_date: date
) -> list[str]:
    """List the log's hourly partitions for all days before ``run_date``."""
    return [
        name
        for name in log_table(spark, log_dir).partitions()
        if name < f"day={run_date}"
    ]


def compact_event_log(
    spark: SparkSession,
    log_dir: str,
    run_date: date,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact small files in the partitions before ``run_date`` to speed up daily reads."""
    log_table(spark, log_dir).compact(
        list_past_partitions(spark, log_dir, run_date), file_bytes
    )


def _day_partitioned_table(
    spark: SparkSession, log_dir: str, schema: StructType
) -> PartitionedTable:
    if not exists(spark, log_dir):
        raise FileNotFoundError(f"There is no event log at {log_dir}")
    return PartitionedTable(spark, log_dir, schema, ("day",))
