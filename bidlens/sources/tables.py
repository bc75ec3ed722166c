"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.schema import LOG_SCHEMA, MESSAGE_SCHEMA, NETWORK_SCHEMA, REQUEST_SCHEMA

EVENTS = "auction_events"
MESSAGES = "auction_messages"
REQUESTS = "incoming_requests"
NETWORKS = "ad_networks"


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log, including its ``day`` and ``hour`` columns."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(data_dir, EVENTS))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages from the event log's source topic."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, MESSAGES))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live requests to be scored."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(data_dir, REQUESTS))


def read_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ad networks that the exchange can call."""
    return spark.read.schema(NETWORK_SCHEMA).parquet(table_path(data_dir, NETWORKS))
