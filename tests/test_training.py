"""Tests for distributed training on synthetic bids with a known target function."""

import subprocess
import sys
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from bidlens.models.linear import fit_ridge
from bidlens.models.scoring import predict_price, predict_status
from bidlens.models.store import ModelStore
from bidlens.operators.sampling import TRAIN, in_split
from bidlens.schema import FLOOR, PRICE
from tests.builders import TOY_FEATURES, TOY_SCHEMA, frame, toy_bids
from tests.comparison import collect_rows

# Too low to broadcast the device and hour weights, so they remain in tables.
SMALL_BROADCAST_THRESHOLD = 1000

TWO_CORE_TRAINING_SCRIPT = """
import sys
import numpy as np
from bidlens.models.training import TrainingSettings, train_model
from bidlens.session import build_session
from tests.builders import TOY_FEATURES, TOY_SCHEMA, frame, toy_bids

spark = build_session("local[2]", {"spark.sql.execution.arrow.maxRecordsPerBatch": "777"})
rows = frame(spark, toy_bids(15_000), TOY_SCHEMA)
model = train_model(rows, TrainingSettings(TOY_FEATURES, epochs=1)).model
np.save(sys.argv[1], model.network.parameters)
"""


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 1000], ids=["broadcast", "rare labels joined"]
)
def test_ridge_regression_matches_closed_form_solution(toy_rows, broadcast_bytes):
    rows, penalty = toy_bids(), 0.05
    is_train = np.array([row["split"] == TRAIN for row in rows])
    levels = list(
        {(name, row[name]) for row in rows for name in TOY_FEATURES.categories}
    )
    design = np.array(
        [[1, row[FLOOR] or 0, *(row[n] == v for n, v in levels)] for row in rows]
    )
    x_train = design[is_train]
    y_train = np.array([row[PRICE] for row in rows])[is_train]
    penalty_matrix = np.diag([0] + [penalty * len(x_train)] * (design.shape[1] - 1))
    expected = design @ np.linalg.solve(
        x_train.T @ x_train + penalty_matrix, x_train.T @ y_train
    )

    model = fit_ridge(
        toy_rows.filter(in_split(TRAIN)), TOY_FEATURES, penalty, broadcast_bytes
    )
    assert bool(model.rare_bytes) == (broadcast_bytes == 1000)
    actual = sorted(
        collect_rows(model.predict(toy_rows).select("sessionId", "prediction"))
    )
    np.testing.assert_allclose(
        [prediction for _, prediction in actual], expected, atol=0.002
    )
