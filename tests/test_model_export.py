"""Tests for exporting a model with a large set of broadcast weights."""

from datetime import date

import numpy as np

from bidlens.models import store
from bidlens.models.scoring import PRICE_TARGET
from bidlens.sources.files import small_table
from tests.builders import lookup_model


def test_label_weights_are_exported_without_large_driver_side_table(
    spark, tmp_path, monkeypatch
):
    def size_checked_small_table(session, rows, schema):
        assert len(rows) < 100
        return small_table(session, rows, schema)

    monkeypatch.setattr(store, "small_table", size_checked_small_table)
    model = lookup_model(PRICE_TARGET, {n: [n / 8] for n in range(10_000, 20_000)})
    model_store = store.ModelStore(spark, str(tmp_path))
    loaded = model_store.load(model_store.publish(model, date(2024, 3, 12)))
    assert loaded.inputs.labels == model.inputs.labels
    np.testing.assert_array_equal(loaded.network.parameters, model.network.parameters)
