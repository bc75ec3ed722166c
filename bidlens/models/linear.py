"""Exact ridge regression of the bid price on one-hot features of any cardinality.

The weights of frequent labels fit into a broadcast and are solved by preconditioned conjugate
gradient, with one pass over cached shards per iteration. The weights of any remaining rare labels
stay in a DataFrame, and the two sets are updated alternately (block coordinate descent). This
converges quickly because a rare label has so few rows that the L2 penalty dominates its data.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.models.inputs import (
    PRE_BID_FEATURES,
    FeatureSet,
    ModelInputs,
    select_frequent_labels,
)
from bidlens.models.shards import Batch, Shards, packed_shards
from bidlens.operators.joins import (
    BROADCAST_BYTES,
    select_features_within_budget,
    join_large_dictionaries,
)
from bidlens.operators.profiling import Scaling
from bidlens.operators.vocabulary import LABEL_BYTES_SQL, aggregate_by_label
from bidlens.schema import PRICE
from bidlens.sources.workspace import materialize

# The preconditioner uses a dense block for this many top labels, and the diagonal for the rest.
_JOINT_LABELS = 1024
_PAIR_BATCH_ROWS = 2048

# Convergence tolerance: the approximate distance from the optimal weights, in units of price.
_TOLERANCE = 5e-4
_MAX_STEPS = 1000


@dataclass(frozen=True)
class LinearModel:
    """A linear model with ``weights`` ordered as one-hot slots, numeric features, then intercept.

    ``rare_weights`` holds the weight (``value``) of each rare ``feature`` and ``label`` pair, and
    ``rare_bytes`` holds the size of that table per feature.
    """

    inputs: ModelInputs
    weights: np.ndarray
    broadcast_bytes: int
    rare_weights: DataFrame | None = None
    rare_bytes: Mapping[str, int] = field(default_factory=dict)

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted price. Labels not seen in training have zero weight."""
        prepared_df = _with_rare_total(self, df)
        return prepared_df.select(*df.columns, _prediction(self, df).alias(output_col))


def fit_ridge(
    bids: DataFrame,
    features: FeatureSet = PRE_BID_FEATURES,
    reg_param: float = 0.001,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> LinearModel:
    """Minimise the mean squared price error plus ``reg_param`` times the sum of squared weights.

    The intercept is not regularised. Numeric features are unscaled with nulls filled as 0, and
    categorical features treat null as its own category. ``bids`` must be non-empty and have no
    null prices. It is scanned several times.
    """
    labels, min_frequency = select_frequent_labels(
        bids, features.categories, broadcast_bytes
    )
    inputs = ModelInputs(labels, dict.fromkeys(features.numbers, Scaling(0.0, 1.0)))
    model = LinearModel(
        inputs, np.zeros(inputs.slots + len(inputs.scaling) + 1), broadcast_bytes
    )
    l2_penalty = reg_param * bids.count()

    for _ in range(_MAX_STEPS):
        partial_residual = F.col(PRICE) - F.col("_rare_total")
        with packed_shards(
            _with_rare_total(model, bids), inputs, partial_residual
        ) as shards:
            model = replace(
                model,
                weights=_solve_conjugate_gradient(
                    shards, inputs, model.weights, l2_penalty
                ),
            )
        if min_frequency == 1:
            return model
        model, weight_error = _update_rare_weights(
            model, bids, min_frequency, l2_penalty
        )
        if weight_error < _TOLERANCE:
            return model
    raise ArithmeticError("The weights of the rare labels did not converge")


def _with_rare_total(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add the sum of each row's rare-label weights, broadcasting the small lookup tables."""
    lookups = {
        c: model.rare_weights.filter(F.col("feature") == c) for c in model.rare_bytes
    }
    small_features = select_features_within_budget(
        model.rare_bytes, model.broadcast_bytes
    )
    large_lookups = {
        name: lookup for name, lookup in lookups.items() if name not in small_features
    }
    joined_df = join_large_dictionaries(df, large_lookups, suffix="_weight")
    for name in small_features:
        lookup = F.broadcast(
            lookups[name].select("label", "value").toDF("_key", f"{name}_weight")
        )
        keyed_df = joined_df.withColumn("_key", F.col(name).cast("string"))
        joined_df = keyed_df.join(lookup, "_key", "left")
    total = sum((F.zeroifnull(f"{name}_weight") for name in lookups), F.lit(0.0))
    return joined_df.select(*df.columns, total.alias("_rare_total"))


def _prediction(model: LinearModel, df: DataFrame) -> Column:
    scaling = model.inputs.scaling
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.inputs.labels, model.weights)
    )

    @F.arrow_udf("double")
    def frequent_total(features: pa.Array) -> pa.Array:
        labels, weights = broadcast_model.value
        encoded = ModelInputs(labels, scaling).encode(
            pa.RecordBatch.from_struct_array(features)
        )
        return pa.array(_apply(*encoded, weights))

    return frequent_total(F.struct(*model.inputs.columns)) + F.col("_rare_total")


def _update_rare_weights(
    model: LinearModel, df: DataFrame, min_frequency: int, l2_penalty: float
) -> tuple[LinearModel, float]:
    """Update all rare-label weights once, returning the model and their error before the update.

    All rare labels in a row are updated simultaneously. To prevent overshooting, the step is
    damped by counting each row once for every feature that may have rare labels.
    """
    features = list(model.inputs.labels)
    residuals_df = _with_rare_total(model, df).select(
        *features, (F.col(PRICE) - _prediction(model, df)).alias("residual")
    )
    agg_exprs = F.count("*").alias("frequency"), F.sum("residual").alias("residual")
    is_rare = F.isnotnull("label") & (F.col("frequency") < min_frequency)
    rare_df = aggregate_by_label(residuals_df, features, *agg_exprs).filter(is_rare)
    weight = F.lit(0.0)
    if model.rare_weights is not None:
        rare_df = rare_df.join(model.rare_weights, ["feature", "label"])
        weight = F.col("value")
    neg_grad = F.col("residual") - l2_penalty * weight
    step = neg_grad / (
        len(model.rare_bytes or features) * F.col("frequency") + l2_penalty
    )
    updated_df = materialize(
        rare_df.select(
            "feature",
            "label",
            (weight + step).alias("value"),
            F.abs(neg_grad).alias("slope"),
        )
    )
    stats = (
        updated_df.groupBy("feature")
        .agg(F.sum(F.expr(LABEL_BYTES_SQL)), F.max("slope"))
        .collect()
    )
    sizes = {feature: size for feature, size, _ in sorted(stats)}
    weight_error = max((max_grad for *_, max_grad in stats), default=0.0) / l2_penalty
    return (
        replace(model, rare_weights=updated_df.drop("slope"), rare_bytes=sizes),
        weight_error,
    )


def _solve_conjugate_gradient(
    shards: Shards, inputs: ModelInputs, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Solve the normal equations by conjugate gradient, starting from ``weights``."""
    penalties = np.append(np.full(len(weights) - 1, l2_penalty), 0.0)
    # Out-of-vocabulary slots represent labels that are solved separately, so their weights stay 0.
    mask = np.ones(len(weights))
    mask[[slots[-1] for slots in inputs.slot_ranges.values()]] = 0

    correlations, diagonal = shards.sum(_residual_correlations, weights)
    precondition = _build_preconditioner(
        shards, inputs.slots, diagonal * mask, penalties
    )
    residual = (correlations - penalties * weights) * mask
    direction, prev_rho = np.zeros_like(weights), 1.0
    for _ in range(_MAX_STEPS):
        preconditioned = precondition(residual) * mask
        rho = residual @ preconditioned
        if rho <= l2_penalty * _TOLERANCE**2:
            return weights
        direction = preconditioned + rho / prev_rho * direction
        hessian_product = (
            shards.sum(_gram_product, direction)[0] + penalties * direction
        ) * mask
        step_size = rho / (direction @ hessian_product)
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product
        prev_rho = rho
    raise ArithmeticError("The weights of the frequent labels did not converge")


def _build_preconditioner(
    shards: Shards, num_slots: int, diagonal: np.ndarray, penalties: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a block Jacobi preconditioner, exact for the intercept and the most frequent labels.

    These are highly collinear (e.g. an app and its publisher) and would otherwise need hundreds
    of passes to converge.
    """
    top_slots = np.argsort(-diagonal[:num_slots], kind="stable")[:_JOINT_LABELS]
    block_indices = np.append(top_slots[diagonal[top_slots] > 0], len(diagonal) - 1)
    index_map = np.full(len(diagonal), len(block_indices), np.int32)
    index_map[block_indices] = np.arange(len(block_indices))
    (cooccurrences,) = shards.sum(
        partial(_count_cooccurrences, len(block_indices)), index_map
    )
    block_inverse = np.linalg.inv(cooccurrences + np.diag(penalties[block_indices]))

    def precondition(residual: np.ndarray) -> np.ndarray:
        preconditioned = residual / (diagonal + penalties)
        preconditioned[block_indices] = block_inverse @ residual[block_indices]
        return preconditioned

    return precondition


def _apply(slots: np.ndarray, numeric: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply a batch's design matrix by ``weights``."""
    return (
        weights[slots].sum(axis=1)
        + numeric @ weights[-1 - numeric.shape[1] : -1]
        + weights[-1]
    )


def _add_transpose_product(
    acc: np.ndarray, slots: np.ndarray, numeric: np.ndarray, values: np.ndarray
) -> None:
    """Add the product of a batch's transposed design matrix and ``values`` to ``acc`` in place."""
    np.add.at(acc, slots.ravel(), np.repeat(values, slots.shape[1]))
    acc[-1 - numeric.shape[1] :] += np.append(values @ numeric, values.sum())


def _residual_correlations(
    batches: Iterator[Batch], weights: np.ndarray
) -> Sequence[np.ndarray]:
    correlations, diagonal = np.zeros((2, len(weights)))
    for slots, numeric, labels, _ in batches:
        _add_transpose_product(
            correlations, slots, numeric, labels - _apply(slots, numeric, weights)
        )
        _add_transpose_product(diagonal, slots, numeric**2, np.ones(len(labels)))
    return correlations, diagonal


def _gram_product(
    batches: Iterator[Batch], direction: np.ndarray
) -> Sequence[np.ndarray]:
    product = np.zeros_like(direction)
    for slots, numeric, *_ in batches:
        _add_transpose_product(
            product, slots, numeric, _apply(slots, numeric, direction)
        )
    return [product]


def _count_cooccurrences(
    size: int, batches: Iterator[Batch], index_map: np.ndarray
) -> Sequence[np.ndarray]:
    """Count pairwise co-occurrences in the dense block. All other slots map to index ``size``."""
    counts = np.zeros((size + 1) ** 2)
    for chunk in (
        chunk for batch in batches for chunk in batch.parts(_PAIR_BATCH_ROWS)
    ):
        active = np.pad(
            index_map[chunk.slots], ((0, 0), (0, 1)), constant_values=index_map[-1]
        )
        np.add.at(
            counts, (active[:, :, None] * (size + 1) + active[:, None, :]).ravel(), 1.0
        )
    return [counts.reshape(size + 1, -1)[:size, :size].copy()]
