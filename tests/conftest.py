"""Shared SparkSession and test data fixtures."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from bidlens.schema import LOG_SCHEMA, MESSAGE_SCHEMA, REQUEST_SCHEMA
from bidlens.session import build_session
from bidlens.sources.workspace import materialize
from tests.builders import (
    TOY_SCHEMA,
    arrow_table,
    frame,
    message,
    edge_case_events,
    toy_bids,
)

pytest.register_assert_rewrite("tests.comparison")

CLEAN_TABLES = (
    "ad_networks",
    "saved_models",
    "model_features",
    "model_labels",
    "model_units",
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a non-UTC SparkSession, since results must not depend on the session time zone."""
    conf = {
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset large enough to evaluate models and random sampling."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest dataset and append edge-case events, messages and requests."""
    source_dir = Path(small_dir)
    target_dir = tmp_path_factory.mktemp("odd")
    events = edge_case_events()
    messages = [
        message(offset, row, partition=9) for offset, row in enumerate(events[:150])
    ]
    edge_case_tables = {
        "auction_events": arrow_table(events, LOG_SCHEMA),
        "auction_messages": arrow_table(messages, MESSAGE_SCHEMA),
        "incoming_requests": arrow_table(events[:40], REQUEST_SCHEMA),
    }
    for name, edge_cases in edge_case_tables.items():
        base_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), target_dir / f"{name}.parquet"
        )
    for name in CLEAN_TABLES:
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture(scope="session")
def toy_rows(spark: SparkSession) -> DataFrame:
    """Return the toy bids as a materialized DataFrame."""
    return materialize(frame(spark, toy_bids(), TOY_SCHEMA).coalesce(2))


@pytest.fixture
def unmerged_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and auto-broadcast joins to mimic execution at scale."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)
