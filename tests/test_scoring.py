"""Tests for stored model evaluation and serving decisions."""

from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from bidlens.functions.times import LATEST_MS
from bidlens.models.scoring import PRICE_TARGET, predict_price
from bidlens.models.store import ModelStore
from bidlens.queries import scoring, streams
from bidlens.queries.sql import duckdb_sql
from bidlens.schema import PRICE
from tests.comparison import assert_same_rows, duckdb_result

MONDAY = date(2024, 3, 11)
TUESDAY = date(2024, 3, 12)


def test_feature_ablation_matches_scoring_with_null_column(spark, odd_dir):
    model = ModelStore(spark, odd_dir).current(PRICE_TARGET)
    inliers = duckdb_result(duckdb_sql("remove_outliers"), odd_dir)
    rows = inliers.filter(inliers[PRICE].is_valid()).combine_chunks().to_batches()[0]

    def compute_mse(batch):
        predictions = model.network.outputs(*model.inputs.encode(batch))[:, 0]
        return np.square(predictions - batch[PRICE].to_numpy()).mean()

    expected = []
    for name in model.inputs.columns:
        ablated_mse = compute_mse(
            rows.drop_columns(name).append_column(name, pa.nulls(len(rows)))
        )
        expected.append(
            (
                name,
                len(rows),
                compute_mse(rows),
                ablated_mse,
                ablated_mse / compute_mse(rows),
            )
        )
    assert len(expected) == 36
    assert_same_rows(scoring.feature_knockout_importance(spark, odd_dir), expected)


def test_streaming_decisions_match_batch(spark, odd_dir):
    batch_result = scoring.explore_exploit(spark, odd_dir).toArrow()
    stream_result = streams.serve_request_stream(spark, odd_dir).toArrow()
    assert_same_rows(
        stream_result.select(batch_result.column_names), batch_result, tolerance=0
    )

    score_columns = ["sessionId", "networkId", "predictedPrice", "bidProbability"]
    expected = duckdb_result(duckdb_sql("score_requests"), odd_dir)
    assert_same_rows(
        stream_result.select(score_columns), expected.select(score_columns)
    )
    assert set(stream_result["arm"].to_pylist()) == {"model", "random"}
    for row in stream_result.to_pylist():
        is_eligible = row["arm"] == "random" or row["bidProbability"] >= 0.2
        assert row["send"] == (is_eligible and row["usedPrice"] >= 0.5)
