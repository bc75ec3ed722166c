"""Model input encoding: one-hot categorical features and standardized numeric features."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.operators.encoding import label_positions, labels_by_feature
from bidlens.operators.profiling import Scaling
from bidlens.operators.vocabulary import LABEL_BYTES_SQL, value_counts
from bidlens.schema import CATEGORY_COLUMNS, FLOOR, PRE_BID_CATEGORIES, SCALAR_FEATURES
from bidlens.sources.workspace import cached


@dataclass(frozen=True)
class FeatureSet:
    """A model's categorical (one-hot encoded) and numeric (standardized) input columns."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    def without(self, excluded: Collection[str]) -> "FeatureSet":
        """Return a copy of this set without the given features."""
        return FeatureSet(
            tuple(name for name in self.categories if name not in excluded),
            tuple(name for name in self.numbers if name not in excluded),
        )


# All columns except the price. Five are only available after a network responds, so a model
# trained on these features can explain prices but can't serve requests.
ALL_FEATURES = FeatureSet(CATEGORY_COLUMNS, SCALAR_FEATURES)
PRE_BID_FEATURES = FeatureSet(PRE_BID_CATEGORIES, (FLOOR,))


@dataclass(frozen=True)
class ModelInputs:
    """A model's input encoding.

    Each categorical feature has one slot per label, followed by an out-of-vocabulary (OOV) slot.
    """

    labels: Mapping[str, pa.Array]
    scaling: Mapping[str, Scaling]

    @property
    def columns(self) -> list[str]:
        """The model's input columns."""
        return [*self.labels, *self.scaling]

    @property
    def slot_ranges(self) -> dict[str, range]:
        """The slot range of each categorical feature. Each range ends with the OOV slot."""
        ranges, start = {}, 0
        for feature, labels in self.labels.items():
            ranges[feature] = range(start, start + len(labels) + 1)
            start += len(labels) + 1
        return ranges

    @property
    def slots(self) -> int:
        """The total width of the one-hot inputs."""
        return sum(len(labels) + 1 for labels in self.labels.values())

    def slots_of(self, feature: str, values: pa.Array) -> np.ndarray:
        """Return the slot index of each value of a categorical feature."""
        positions = label_positions(values, self.labels[feature]).to_numpy()
        return positions + self.slot_ranges[feature].start

    def scaled(self, feature: str, values: pa.Array) -> np.ndarray:
        """Return the z-scores of a numeric feature, replacing null or non-finite results with 0."""
        mean, std = self.scaling[feature]
        with np.errstate(all="ignore"):
            z_scores = (
                values.cast(pa.float64()).to_numpy(zero_copy_only=False) - mean
            ) / std
        return np.where(np.isfinite(z_scores), z_scores, 0.0)

    def encode(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch as matrices of slot indices and z-scores, with one row per input row."""
        slots = np.empty((len(batch), len(self.labels)), np.int32)
        for i, feature in enumerate(self.labels):
            slots[:, i] = self.slots_of(feature, batch[feature])
        z_scores = np.empty((len(batch), len(self.scaling)))
        for i, feature in enumerate(self.scaling):
            z_scores[:, i] = self.scaled(feature, batch[feature])
        return slots, z_scores


def select_frequent_labels(
    df: DataFrame, features: Sequence[str], budget_bytes: int
) -> tuple[dict[str, pa.Array], int]:
    """Select the most frequent labels that fit in ``budget_bytes`` with one weight each, plus null.

    Returns the labels by feature and the minimum frequency threshold, so that the caller can keep
    rarer labels in a table. The threshold is computed from a histogram first, so nothing larger
    than the budget is collected to the driver.
    """
    min_freq = 1
    if not features:
        return {}, min_freq
    with cached(value_counts(df, features)) as counts:
        # Bin frequencies on a log scale in 2% steps, which gives at most 2,200 bins.
        bins = counts.dropna().groupBy(F.expr("floor(log(1.02, frequency))"))
        histogram = bins.agg(F.max("frequency"), F.expr(f"sum({LABEL_BYTES_SQL} + 8)"))
        for _, frequency, bin_bytes in sorted(histogram.collect(), reverse=True):
            budget_bytes -= bin_bytes
            if budget_bytes < 0:
                min_freq = frequency + 1
                break
        selected = counts.filter(
            F.isnull("label") | (F.col("frequency") >= min_freq)
        ).toArrow()
    sorted_labels = selected.sort_by(
        [("frequency", "descending"), ("label", "ascending")]
    )
    return labels_by_feature(sorted_labels, features), min_freq
