"""A NumPy multilayer perceptron and its loss functions, evaluated per batch in Spark tasks.

One-hot inputs are never expanded to dense vectors. A row is represented by its *slots*, the
indices of its non-zero entries, and the first layer sums the weight rows at those indices.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

RMSPROP_DECAY = 0.9
RMSPROP_EPSILON = 1e-7
AVERAGED_STEPS = 8

# The decay factor underflows to zero within this many steps, even in double precision.
_DECAY_STEPS = 7_100

# First-layer initialisation uses the Glorot limit for about 6,500 inputs. The number of active
# slots per row is fixed, so the limit must not shrink as the vocabularies grow.
INPUT_WEIGHT_LIMIT = 0.03

# Probabilities are clipped to this minimum when computing log loss.
MIN_PROBABILITY = 1e-15

# The first-layer weights of this many rows fit in the CPU cache.
_CACHED_ROWS = 32

# The optimiser makes about a dozen passes over its values, so it works in chunks of this size.
_CACHED_NUMBERS = 32_768


@dataclass(frozen=True)
class Architecture:
    """Network dimensions: the number of one-hot slots, numeric inputs and units per layer."""

    slots: int
    numbers: int
    units: tuple[int, ...]
    activation: str = "relu"

    def __post_init__(self) -> None:
        if self.activation not in ("relu", "sigmoid"):
            raise ValueError(
                f"Unknown activation {self.activation!r}; use 'relu' or 'sigmoid'"
            )

    @property
    def layer_shapes(self) -> list[tuple[int, int]]:
        """The (dense inputs, units) shape of each layer."""
        return list(pairwise((self.numbers, *self.units)))

    @property
    def size(self) -> int:
        """The total number of parameters."""
        dense_size = sum((fan_in + 1) * units for fan_in, units in self.layer_shapes)
        return self.slots * self.units[0] + dense_size


class Gradient(NamedTuple):
    """A batch's mean gradient: one row per active slot, plus the dense parameter gradients."""

    slots: np.ndarray
    slot_rows: np.ndarray
    dense: np.ndarray


class Network:
    """A multilayer perceptron whose weights are views of one flat vector that Spark serialises."""

    def __init__(self, architecture: Architecture, parameters: np.ndarray):
        self.architecture = architecture
        self.parameters = parameters
        width = architecture.units[0]
        slot_params, self.dense = np.split(parameters, [architecture.slots * width])
        self.slot_weights = slot_params.reshape(architecture.slots, width)
        self.weights: list[np.ndarray] = []
        self.biases: list[np.ndarray] = []
        remaining = self.dense
        for fan_in, units in architecture.layer_shapes:
            weights, biases, remaining = np.split(
                remaining, [fan_in * units, (fan_in + 1) * units]
            )
            self.weights.append(weights.reshape(fan_in, units))
            self.biases.append(biases)

    @classmethod
    def initial(
        cls, architecture: Architecture, output_bias: Sequence[float], seed: int
    ) -> "Network":
        """Create a float32 network with Glorot-uniform weights and zero hidden-layer biases.

        Only the slot weights depend on the slot count, which may cover just the broadcast slots.
        """
        rng = np.random.default_rng(seed)
        network = cls(architecture, np.zeros(architecture.size, np.float32))
        for weights in network.weights[1:]:
            limit = np.sqrt(6 / sum(weights.shape))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
        for weights in (network.weights[0], network.slot_weights):
            weights[:] = rng.uniform(
                -INPUT_WEIGHT_LIMIT, INPUT_WEIGHT_LIMIT, weights.shape
            )
        network.biases[-1][:] = output_bias
        return network

    def first_layer(self, slots: np.ndarray, numeric: np.ndarray) -> np.ndarray:
        """Compute the first-layer pre-activations, which are additive in the inputs."""
        preactivations = numeric @ self.weights[0] + self.biases[0]
        for start in range(0, len(slots), _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            preactivations[chunk] += self.slot_weights.take(slots[chunk].T, axis=0).sum(
                axis=0
            )
        return preactivations

    def outputs_from(self, preactivations: np.ndarray) -> np.ndarray:
        """Compute the network outputs from the first-layer pre-activations."""
        return self._layer_values(preactivations)[-1]

    def outputs(self, slots: np.ndarray, numeric: np.ndarray) -> np.ndarray:
        """Run a forward pass on a batch."""
        return self.outputs_from(self.first_layer(slots, numeric))

    def gradient(
        self, slots: np.ndarray, numeric: np.ndarray, labels: np.ndarray, loss: "Loss"
    ) -> tuple[np.ndarray, Gradient]:
        """Return a batch's outputs and the gradient of its mean loss, using backpropagation."""
        *layer_inputs, outputs = numeric, *self._layer_values(
            self.first_layer(slots, numeric)
        )
        grad = loss.slope(outputs, labels) / len(labels)
        dense_grads: list[np.ndarray] = []
        for layer, inputs in reversed(list(enumerate(layer_inputs))):
            dense_grads[:0] = (inputs.T @ grad).ravel(), grad.sum(axis=0)
            if layer:
                grad = (grad @ self.weights[layer].T) * self._activation_slope(inputs)
        return outputs, Gradient(
            *_sum_by_slot(slots, grad, self._scratch), np.concatenate(dense_grads)
        )

    @cached_property
    def _scratch(self) -> np.ndarray:
        return np.empty(self.architecture.slots, np.intp)

    def _layer_values(self, preactivations: np.ndarray) -> list[np.ndarray]:
        activations = []
        for weights, biases in zip(self.weights[1:], self.biases[1:], strict=True):
            activations.append(self._activate(preactivations))
            preactivations = activations[-1] @ weights + biases
        return [*activations, preactivations]

    def _activate(self, preactivations: np.ndarray) -> np.ndarray:
        if self.architecture.activation == "relu":
            return np.maximum(preactivations, 0)
        return 0.5 + 0.5 * np.tanh(0.5 * preactivations)

    def _activation_slope(self, activations: np.ndarray) -> np.ndarray:
        if self.architecture.activation == "relu":
            return activations > 0
        return activations * (1 - activations)


def _sum_by_slot(
    slots: np.ndarray, values: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slots and, for each, the sum of ``values`` over the rows containing it.

    Most slots occur in a single row and need no aggregation. The rest are summed in one matrix
    product. To avoid a sort, ``scratch`` maps each slot to the flat index of one occurrence.
    """
    num_rows, num_features = slots.shape
    flat_slots = slots.ravel().astype(np.intp)
    scratch[flat_slots] = np.arange(len(flat_slots))
    group_ids = scratch.take(flat_slots)
    counts = np.bincount(group_ids)
    (repeated,), (singletons,) = (counts > 1).nonzero(), (counts == 1).nonzero()

    # Slots that occur once all map to a trailing dummy row, which is excluded from the product.
    row_offsets = np.full(len(flat_slots), len(repeated) * num_rows)
    row_offsets[repeated] = np.arange(0, len(repeated) * num_rows, num_rows)
    indicator = np.zeros((len(repeated) + 1, num_rows), values.dtype)
    indicator.reshape(-1)[
        row_offsets.take(group_ids) + np.arange(num_rows).repeat(num_features)
    ] = 1
    sums = np.empty((len(repeated) + len(singletons), values.shape[1]), values.dtype)
    np.matmul(indicator[:-1], values, out=sums[: len(repeated)])
    values.take(
        singletons // max(1, num_features),
        axis=0,
        out=sums[len(repeated) :],
        mode="clip",
    )
    return flat_slots.take(np.concatenate([repeated, singletons])), sums


def _put_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``matrix[indices] = rows``, copying whole rows instead of individual elements."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype).put(indices, rows.view(row_dtype))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute a numerically stable softmax along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def rmsprop_step(
    gradient: np.ndarray,
    mean_square: np.ndarray,
    rate: float,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Return the RMSprop step to subtract from the parameters. Updates ``mean_square`` in place."""
    step = np.square(gradient, out=out)
    step *= 1 - RMSPROP_DECAY
    mean_square *= RMSPROP_DECAY
    mean_square += step
    np.sqrt(mean_square, out=step)
    step += RMSPROP_EPSILON
    np.divide(gradient, step, out=step)
    step *= rate
    return step


class SparseRmsProp:
    """RMSprop whose cost per step scales with the batch's active slots, not the total slot count.

    A slot absent from a batch has a zero gradient, so only its mean square needs to decay. That
    decay is applied lazily when the slot next occurs.
    """

    def __init__(self, network: Network, rate: float, max_step: float = np.inf):
        self._network = network
        self._rate = rate
        self._max_step = max_step
        self._mean_squares = Network(
            network.architecture, np.zeros_like(network.parameters)
        )
        self._steps = 0
        self._decays = (RMSPROP_DECAY ** np.arange(_DECAY_STEPS)).astype(
            network.parameters.dtype
        )
        self._decayed_until = np.zeros(network.architecture.slots, np.int64)
        self._last_steps: deque[Gradient] = deque(maxlen=AVERAGED_STEPS)

    def step(self, gradient: Gradient) -> None:
        """Update the network in place."""
        slots = gradient.slots
        mean_squares = self._mean_squares
        weights = self._network.slot_weights
        pending_decay = self._decays.take(
            self._steps - self._decayed_until[slots], mode="clip"
        )
        slot_step = np.empty_like(gradient.slot_rows)
        chunk_size = max(1, _CACHED_NUMBERS // weights.shape[1])
        for start in range(0, len(slots), chunk_size):
            chunk = slice(start, start + chunk_size)
            chunk_squares = mean_squares.slot_weights.take(slots[chunk], axis=0)
            chunk_squares *= pending_decay[chunk, None]
            rmsprop_step(
                gradient.slot_rows[chunk],
                chunk_squares,
                self._rate,
                out=slot_step[chunk],
            )
            _put_rows(mean_squares.slot_weights, slots[chunk], chunk_squares)
            chunk_weights = weights.take(slots[chunk], axis=0)
            chunk_weights -= slot_step[chunk]
            _put_rows(weights, slots[chunk], chunk_weights)

        dense_step = rmsprop_step(gradient.dense, mean_squares.dense, self._rate)
        dense_step /= max(1.0, np.linalg.norm(dense_step) / self._max_step)
        self._steps += 1
        self._decayed_until[slots] = self._steps
        self._network.dense -= dense_step
        self._last_steps.append(Gradient(slots, slot_step, dense_step))

    def settle(self) -> None:
        """Replace the network's weights with their average over the last few steps.

        At a constant learning rate, RMSprop oscillates and shifts all predictions with each step.
        """
        for i, step in enumerate(self._last_steps):
            fraction = i / len(self._last_steps)
            self._network.slot_weights[step.slots] += fraction * step.slot_rows
            self._network.dense += fraction * step.dense


class SquaredError:
    """Squared error loss for a network with one linear output."""

    metrics = ("loss", "mae", "mse")

    def slope(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of each row's loss with respect to its output."""
        return 2 * (outputs - labels.astype(outputs.dtype)[:, None])

    def totals(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the row count followed by the sum of each metric."""
        errors = outputs[:, 0].astype(np.float64) - labels
        sse = errors @ errors
        return np.array([len(errors), sse, np.abs(errors).sum(), sse])


class CrossEntropy:
    """Softmax cross-entropy loss for a network with one output per class."""

    metrics = ("loss", "accuracy")

    def slope(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of each row's loss with respect to its outputs."""
        grad = softmax(outputs)
        grad[np.arange(len(labels)), labels.astype(int)] -= 1
        return grad

    def totals(self, outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the row count followed by the sum of each metric."""
        label_probs = softmax(outputs.astype(np.float64))[
            np.arange(len(labels)), labels.astype(int)
        ]
        log_loss = -np.log(np.maximum(label_probs, MIN_PROBABILITY)).sum()
        return np.array(
            [len(labels), log_loss, (outputs.argmax(axis=1) == labels).sum()]
        )


Loss = SquaredError | CrossEntropy
