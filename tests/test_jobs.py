"""End-to-end CLI tests for the daily jobs, using short training runs."""

import gzip
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from bidlens.cli import main
from bidlens.models.store import ModelStore
from bidlens.operators.encoding import one_hot_positions
from bidlens.queries.sql import duckdb_sql
from bidlens.sources.event_log import write_event_log
from bidlens.sources.tables import read_events
from tests.comparison import assert_same_rows, duckdb_result

RUN_DATE = date(2024, 3, 12)
WINDOW_OPTIONS = {"run_date": RUN_DATE, "lookback_days": 3}


def run_command(*command, **options):
    main(
        [
            *command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def log_dir(spark, odd_dir, tmp_path_factory):
    """Write a partitioned log of recent days that extends past both ends of the lookback window."""
    events_dir = f"{tmp_path_factory.mktemp('log')}/events"
    write_event_log(
        read_events(spark, odd_dir).filter("day >= '2024-03-08'"), events_dir
    )
    return events_dir


@pytest.fixture(scope="module")
def window_dir(spark, odd_dir, tmp_path_factory):
    """Create a data directory containing only the events in the lookback window."""
    data_dir = tmp_path_factory.mktemp("window")
    window_df = read_events(spark, odd_dir).filter(
        "day BETWEEN '2024-03-09' AND '2024-03-11'"
    )
    window_df.write.parquet(f"{data_dir}/auction_events.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def prepared_dir(log_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("prepared"))
    run_command("transform", log=log_dir, output=output_dir, **WINDOW_OPTIONS)
    return output_dir


def test_prepared_files_exceed_4x_compression_ratio(prepared_dir):
    compressed = [
        file.read_bytes() for file in Path(prepared_dir, "train").glob("*.csv.gz")
    ]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert all(text.startswith(b"GDPRConsent,dontTrack,") for text in decompressed)
    assert 0 < 4 * sum(map(len, compressed)) < sum(map(len, decompressed))


def test_empty_lookback_window_publishes_no_model(log_dir, tmp_path):
    with pytest.raises(ValueError, match="Found 0 training rows"):
        run_command("retrain", log=log_dir, models=tmp_path, run_date="2025-01-01")
    assert not list(tmp_path.iterdir())


def test_query_command_writes_result_to_parquet(spark, small_dir, tmp_path):
    run_command("query", "daily_revenue", data=small_dir, output=tmp_path / "result")
    expected = duckdb_result(duckdb_sql("daily_revenue"), small_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)
