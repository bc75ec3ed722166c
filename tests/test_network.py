"""Tests for batch gradients and optimizer steps against finite differences and dense updates."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.models.network import (
    AVERAGED_STEPS,
    Architecture,
    CrossEntropy,
    Gradient,
    Network,
    SparseRmsProp,
    SquaredError,
    softmax,
)


def make_random_batch(rng, batch_size):
    slots = np.column_stack(
        [rng.integers(0, 2, batch_size), rng.integers(2, 12, batch_size)]
    )
    return (
        slots,
        rng.normal(size=(batch_size, 2)),
        rng.integers(0, 3, batch_size).astype(float),
    )


def flatten_gradient(architecture, gradient):
    buffer = Network(architecture, np.zeros(architecture.size))
    buffer.slot_weights[gradient.slots], buffer.dense[:] = (
        gradient.slot_rows,
        gradient.dense,
    )
    return buffer.parameters


@pytest.mark.parametrize("activation", ["relu", "sigmoid"])
@pytest.mark.parametrize(
    ("loss", "outputs"), [(SquaredError(), 1), (CrossEntropy(), 3)]
)
@given(seed=st.integers(0, 1000), rows=st.integers(1, 40))
@settings(max_examples=10, deadline=None, derandomize=True, database=None)
def test_gradient_matches_finite_differences(activation, loss, outputs, seed, rows):
    rng = np.random.default_rng(seed)
    architecture = Architecture(12, 2, (4, 3, outputs), activation)
    parameters = 0.5 * rng.normal(size=architecture.size)
    slots, numeric_features, labels = make_random_batch(rng, rows)

    def mean_loss(params):
        return (
            loss.totals(
                Network(architecture, params).outputs(slots, numeric_features), labels
            )[1]
            / rows
        )

    perturbations = 1e-7 * np.eye(architecture.size)
    expected = [
        (mean_loss(parameters + d) - mean_loss(parameters - d)) / 2e-7
        for d in perturbations
    ]
    _, gradient = Network(architecture, parameters).gradient(
        slots, numeric_features, labels, loss
    )
    np.testing.assert_allclose(
        flatten_gradient(architecture, gradient), expected, atol=1e-5
    )


def test_sparse_rmsprop_matches_dense_rmsprop():
    rng = np.random.default_rng(5)
    architecture = Architecture(12, 2, (4, 3, 1))
    expected_params = rng.normal(size=architecture.size)
    square_avg = np.zeros(architecture.size)
    network = Network(architecture, expected_params.copy())
    optimizer = SparseRmsProp(network, rate=0.01)
    param_history = []
    for _ in range(30):
        _, gradient = network.gradient(*make_random_batch(rng, 3), SquaredError())
        optimizer.step(gradient)
        flat_gradient = flatten_gradient(architecture, gradient)
        square_avg = 0.9 * square_avg + 0.1 * flat_gradient**2
        expected_params -= 0.01 * flat_gradient / (np.sqrt(square_avg) + 1e-7)
        param_history.append(expected_params.copy())
    np.testing.assert_allclose(network.parameters, expected_params, atol=1e-12)

    optimizer.settle()
    np.testing.assert_allclose(
        network.parameters, np.mean(param_history[-AVERAGED_STEPS:], axis=0)
    )


def test_dense_layer_update_is_clipped_to_max_step():
    network = Network.initial(Architecture(12, 2, (4, 3, 1), "sigmoid"), [0.0], seed=1)
    initial_params = network.dense.copy()
    _, gradient = network.gradient(
        *make_random_batch(np.random.default_rng(5), 8), SquaredError()
    )
    SparseRmsProp(network, rate=0.1, max_step=0.05).step(gradient)
    assert np.linalg.norm(network.dense - initial_params) == pytest.approx(
        0.05, rel=1e-4
    )


def test_softmax_is_numerically_stable_for_large_logits():
    np.testing.assert_allclose(
        softmax(np.array([[1e300, 1e300, -1e300]])), [[0.5, 0.5, 0]]
    )


def test_unknown_activation_raises_value_error():
    with pytest.raises(ValueError, match="tanh"):
        Architecture(1, 1, (1,), "tanh")


def test_large_sparse_update_is_correct_with_bounded_memory():
    network = Network.initial(Architecture(20_000, 0, (100, 1)), [0.0], seed=1)
    rng = np.random.default_rng(5)
    expected = network.slot_weights.copy()
    slots = rng.permutation(20_000)[:10_000]
    slot_gradients = rng.normal(size=(10_000, 100)).astype(np.float32)
    expected[slots] -= 0.1 * slot_gradients / (np.sqrt(0.1 * slot_gradients**2) + 1e-7)

    optimizer = SparseRmsProp(network, rate=0.1)
    tracemalloc.start()
    optimizer.step(Gradient(slots, slot_gradients, np.zeros_like(network.dense)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_allclose(network.slot_weights, expected, atol=1e-6)
    assert peak_bytes < 1.5 * slot_gradients.nbytes


@pytest.mark.parametrize("features", [0, 2])
def test_batch_gradient_averages_row_gradients_without_sorting(monkeypatch, features):
    rng = np.random.default_rng(5)
    architecture = Architecture(12, 2, (4, 3, 1))
    network = Network(architecture, rng.normal(size=architecture.size))
    slots, numeric_features, labels = make_random_batch(rng, 12)

    def compute_gradient(indices):
        batch = slots[indices, :features], numeric_features[indices], labels[indices]
        return flatten_gradient(
            architecture, network.gradient(*batch, SquaredError())[1]
        )

    with monkeypatch.context() as patch:
        patch.delattr(np, "sort")
        batch_gradient = compute_gradient(slice(None))
        row_gradients = [compute_gradient([i]) for i in range(12)]
    np.testing.assert_allclose(
        batch_gradient, np.mean(row_gradients, axis=0), atol=1e-12
    )
