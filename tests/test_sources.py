"""Tests for file I/O, the event log and the shared checkpoint directory."""

import math
from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from bidlens.operators.quality import validate_auction_log
from bidlens.schema import (
    BOOLEAN,
    DOUBLE,
    LOG_SCHEMA,
    LONG,
    TEXT,
    SchemaMismatch,
    struct_of,
)
from bidlens.sources.event_log import scan_recent_days, write_event_log
from bidlens.sources.files import read_csv, small_table, write_csv
from bidlens.sources.filesystem import exists
from bidlens.sources.workspace import materialize, get_checkpoint_dir, stage_scope
from tests.builders import EDGE_CASE_TEXTS, event, frame
from tests.comparison import assert_same_rows


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    special_strings = ["".join(chars) for chars in product(',"\\\n\r a', repeat=3)]
    texts = [None, *EDGE_CASE_TEXTS, *special_strings]
    rows = [(text, text, text) for text in texts] + [("first", "middle", "last")]
    schema = struct_of(first=TEXT, middle=TEXT, last=TEXT)
    write_csv(small_table(spark, rows, schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), rows)


def test_csv_round_trip_preserves_numbers(spark, tmp_path):
    doubles = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        2e23,
    ]
    rows = list(product(doubles, [None, -(2**63)], [None, False]))
    schema = struct_of(price=DOUBLE, id=LONG, flag=BOOLEAN)
    write_csv(small_table(spark, rows, schema), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schema), rows, tolerance=0)


def test_single_csv_file_overwrites_existing_output(spark, tmp_path):
    write_csv(spark.range(0, 100, numPartitions=4), str(tmp_path))
    write_csv(spark.range(0, 3, numPartitions=3), str(tmp_path), single_file=True)
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["id\n0\n1\n2\n"]


def test_read_csv_rejects_header_mismatch(spark, tmp_path):
    write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), struct_of(other=LONG)).collect()


def test_scan_prunes_partitions_outside_lookback_window(spark, tmp_path):
    days = [date(2024, 2, 26), date(2024, 2, 27), date(2024, 2, 29), date(2024, 3, 1)]
    events = [event(day=day, hour=hour) for day in days for hour in (0, 23)]
    log_dir = f"{tmp_path}/log"
    write_event_log(frame(spark, events, LOG_SCHEMA), log_dir)

    scanned_df = scan_recent_days(spark, log_dir, date(2024, 3, 1), days=3)
    assert_same_rows(scanned_df.select("day", "hour"), product(days[1:3], (0, 23)))
    assert len(scanned_df.inputFiles()) == 4
    assert scan_recent_days(spark, log_dir, date(2024, 2, 29)).isEmpty()


def test_scan_raises_on_missing_log(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_recent_days(spark, f"{tmp_path}/nowhere", date(2024, 3, 1))


def test_log_validation_rejects_schema_mismatch(spark):
    events_df = frame(spark, [event()], LOG_SCHEMA)
    invalid_df = events_df.drop("city").withColumn("age", events_df.adFormat)
    with pytest.raises(
        SchemaMismatch, match="age: expected string, found bigint; city"
    ):
        validate_auction_log(invalid_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_stage_scope_deletes_intermediate_tables_and_preserves_result(spark):
    with stage_scope() as persist_result:
        intermediate_df = materialize(spark.range(3))
        result_df = persist_result(intermediate_df.filter("id > 0"))
    assert not any(exists(spark, file) for file in intermediate_df.inputFiles())
    assert_same_rows(result_df, [(1,), (2,)])
