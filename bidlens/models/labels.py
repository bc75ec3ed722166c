"""A model's label weights as a table of ``feature``, ``label`` and ``weights``.

High-cardinality features such as device ids and coordinates have as many labels as there are users.
The broadcast network therefore includes only the features that fit; other weights stay in tables.
"""

from collections.abc import Collection
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.models.scoring import Model
from bidlens.operators.joins import select_features_within_budget
from bidlens.operators.vocabulary import LABEL_BYTES_SQL

# Above this size, training should keep label weights in a table. It holds many copies of the
# broadcast weights, and every shard receives and returns all of them in each epoch.
WEIGHT_BYTES = 16 * 2**20


def split_labels(
    labels: DataFrame, broadcast_bytes: int, max_feature_bytes: float = np.inf
) -> tuple[pa.Table, list[str]]:
    """Return the sorted rows of features that fit in ``broadcast_bytes`` and the names of the rest.

    If not all features fit, tables are needed anyway, so features larger than ``max_feature_bytes``
    are also excluded from the broadcast.
    """
    sizes = labels.groupBy("feature").agg(
        F.expr(f"sum({LABEL_BYTES_SQL} + 8 * size(weights))")
    )
    bytes_by_feature = dict(sizes.collect())
    selected = select_features_within_budget(bytes_by_feature, broadcast_bytes)
    if len(selected) < len(bytes_by_feature):
        selected = [
            name for name in selected if bytes_by_feature[name] <= max_feature_bytes
        ]
    large_features = sorted(bytes_by_feature.keys() - selected)
    small_labels = labels.filter(~F.col("feature").isin(*large_features)).toArrow()
    return (
        small_labels.sort_by([("feature", "ascending"), ("label", "ascending")]),
        large_features,
    )


def with_large_labels(
    model: Model, labels: DataFrame, features: Collection[str]
) -> Model:
    """Return a copy of ``model`` with ``features`` from ``labels`` as its large features."""

    def compute_effects(feature: str) -> DataFrame:
        value = F.zip_with(
            "weights", _oov_weights(model, feature), lambda weight, oov: weight - oov
        )
        return labels.filter(F.col("feature") == feature).select(
            "label", value.alias("value")
        )

    return replace(
        model, large_features={name: compute_effects(name) for name in features}
    )


def get_large_labels(model: Model) -> DataFrame | None:
    """Return the label weights of the large features, or None if the model has none.

    This is the inverse of `with_large_labels`.
    """

    def restore_weights(feature: str) -> DataFrame:
        weights = F.zip_with(
            "value", _oov_weights(model, feature), lambda effect, oov: effect + oov
        )
        columns = F.lit(feature).alias("feature"), "label", weights.alias("weights")
        return model.large_features[feature].select(*columns)

    tables = [restore_weights(name) for name in model.large_features]
    return reduce(DataFrame.union, tables) if tables else None


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of lists, each of length ``width``, to the rows of a matrix."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(lists), width)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists of doubles."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def _oov_weights(model: Model, feature: str) -> Column:
    return F.lit(
        model.network.slot_weights[model.inputs.slot_ranges[feature][-1]].astype(float)
    )
