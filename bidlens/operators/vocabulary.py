"""Frequency-ordered vocabularies for categorical columns, and related reports.

The cardinality of device IDs and coordinates grows with the number of users, so a vocabulary is
stored as a DataFrame rather than on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import quoted, text_literal
from bidlens.operators.joins import fill_missing_features
from bidlens.operators.ordering import number_rows
from bidlens.schema import (
    CATEGORY_COLUMNS,
    CONTEXT_CATEGORIES,
    INT,
    LONG,
    TEXT,
    struct_of,
)
from bidlens.sources.files import read_parquet, materialize_parquet
from bidlens.sources.workspace import materialize, stage_scope

VOCABULARY_SCHEMA = struct_of(feature=TEXT, label=TEXT, frequency=LONG, labelIndex=INT)

# Bytes per label in a broadcast vocabulary: the string, its offset and its hash table entry.
LABEL_BYTES_SQL = "octet_length(label) + 20"


@dataclass(frozen=True)
class Vocabulary:
    """The materialized output of `category_vocabulary`, used to encode categorical features."""

    entries: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str] = CATEGORY_COLUMNS,
        path: str | None = None,
    ) -> "Vocabulary":
        """Fit a vocabulary for ``features``. If ``path`` is given, overwrite it with the result."""
        with stage_scope() as persist:
            entries = category_vocabulary(rows, features)
            return cls(
                materialize_parquet(entries, path, overwrite=True)
                if path
                else persist(entries)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary saved by `fit`."""
        return cls(read_parquet(spark, path, VOCABULARY_SCHEMA))

    def size(self, feature: str) -> int:
        """Return a feature's label count, which is also its out-of-vocabulary (OOV) index."""
        return self._extents.get(feature, (0, 0))[0]

    def size_in_bytes(self, feature: str) -> int:
        """Return the estimated memory footprint of a feature's vocabulary in a task."""
        return self._extents.get(feature, (0, 0))[1]

    @cached_property
    def _extents(self) -> dict[str, tuple[int, int]]:
        sizes = self.entries.groupBy("feature").agg(
            F.count("*"), F.sum(F.expr(LABEL_BYTES_SQL))
        )
        return {
            feature: (num_labels, num_bytes)
            for feature, num_labels, num_bytes in sizes.collect()
        }


def aggregate_by_label(
    rows: DataFrame, features: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by each feature separately in one pass, with a row per ``feature`` and ``label``.

    A label is a value cast to string, and nulls form their own group. Features are identified by
    index until after the aggregation, because hashing their names for every value would take a
    third of the runtime.
    """
    labels = ", ".join(f"string({quoted(name)})" for name in features)
    names = ", ".join(map(text_literal, features))
    return (
        rows.selectExpr("*", f"posexplode(array({labels})) AS (_feature, _label)")
        .groupBy("_feature", "_label")
        .agg(*aggregates)
        .withColumn("_feature", F.expr(f"array({names})[_feature]"))
        .withColumnsRenamed({"_feature": "feature", "_label": "label"})
    )


def value_counts(
    rows: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count the ``frequency`` of each value per ``feature``, including nulls."""
    return aggregate_by_label(rows, features, F.count("*").alias("frequency"))


def label_counts(
    rows: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return `value_counts` excluding nulls, which are not treated as labels."""
    return value_counts(rows, features).filter("label IS NOT NULL")


def category_vocabulary(
    rows: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Index each feature's labels from 0 by descending frequency, breaking ties by code point."""
    return _rank_labels(label_counts(rows, features), len(features))


def capped_vocabulary(
    rows: DataFrame, max_labels: int, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each feature's ``max_labels`` most frequent labels, plus an out-of-vocabulary row.

    The OOV row has a null label. It counts the excluded labels, and the rows whose value is either
    excluded or null.
    """
    counts = materialize(value_counts(rows, features))
    top_labels = _top_k_labels(
        counts.filter("label IS NOT NULL"), max_labels, len(features)
    ).selectExpr("feature", "labelIndex", "label", "frequency", "0L AS foldedLabels")

    def compute_totals(entries: DataFrame, prefix: str) -> DataFrame:
        return entries.groupBy("feature").agg(
            F.count("label").alias(f"{prefix}Labels"),
            F.sum("frequency").alias(f"{prefix}Rows"),
        )

    totals = compute_totals(counts, "all").join(
        compute_totals(top_labels, "kept"), "feature", "left"
    )
    oov_entries = fill_missing_features(
        totals, features, zero=totals.columns[1:]
    ).selectExpr(
        "feature",
        "int(keptLabels) AS labelIndex",
        "string(NULL) AS label",
        "allRows - keptRows AS frequency",
        "allLabels - keptLabels AS foldedLabels",
    )
    return top_labels.unionByName(oov_entries)


def unseen_label_rates(
    requests: DataFrame,
    train_df: DataFrame,
    features: Sequence[str] = CONTEXT_CATEGORIES,
) -> DataFrame:
    """Compute each feature's OOV rate in ``requests``: values that are null or not in ``train_df``.

    Both sides are aggregated to one row per label before the join, so hot labels cause no skew.
    """
    known_labels = label_counts(train_df, features).selectExpr(
        "feature", "label", "true AS known"
    )
    counts = value_counts(requests, features).join(
        known_labels, ["feature", "label"], "left"
    )
    is_unseen = "label IS NOT NULL AND known IS NULL"
    rates = counts.groupBy("feature").agg(
        F.expr("sum(frequency) AS requests"),
        F.expr("sum(if(label IS NULL, frequency, 0)) AS nullValues"),
        F.expr(f"sum(if({is_unseen}, frequency, 0)) AS unseenValues"),
        F.expr(f"count_if({is_unseen}) AS unseenLabels"),
    )
    return fill_missing_features(rates, features, zero=rates.columns[1:]).withColumn(
        "spareShare", F.expr("try_divide(nullValues + unseenValues, requests)")
    )


def vocabulary_changes(old_vocab: DataFrame, new_vocab: DataFrame) -> DataFrame:
    """Diff two vocabularies, classifying each label as added, removed, moved or unchanged."""

    def prefix_columns(entries: DataFrame, prefix: str) -> DataFrame:
        return entries.withColumnsRenamed(
            {"labelIndex": f"{prefix}Index", "frequency": f"{prefix}Frequency"}
        )

    change = (
        F.when(F.isnull("oldIndex"), "added")
        .when(F.isnull("newIndex"), "removed")
        .when(F.col("oldIndex") != F.col("newIndex"), "moved")
        .otherwise("same")
    )
    frequency_cols = ["oldFrequency", "newFrequency"]
    return (
        prefix_columns(old_vocab, "old")
        .join(prefix_columns(new_vocab, "new"), ["feature", "label"], "full")
        .fillna(0, frequency_cols)
        .select(
            "feature",
            "label",
            "oldIndex",
            "newIndex",
            *frequency_cols,
            change.alias("change"),
        )
    )


def _label_order() -> list[Column]:
    return [F.desc("frequency"), F.asc("label")]


def _rank_labels(counts: DataFrame, features: int) -> DataFrame:
    ranked_df = number_rows(
        counts, "feature", _label_order(), "labelIndex", groups=features
    )
    return ranked_df.withColumn("labelIndex", F.col("labelIndex").cast("int"))


def _top_k_labels(counts: DataFrame, k: int, features: int) -> DataFrame:
    """Return the ``k`` most frequent labels per feature.

    Up to the window group limit threshold, Spark applies the limit in each task before the shuffle.
    """
    if k > int(
        counts.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return _rank_labels(counts, features).filter(F.col("labelIndex") < k)
    rank = F.row_number().over(Window.partitionBy("feature").orderBy(_label_order()))
    top_labels = counts.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_labels.withColumn("labelIndex", F.col("rank") - 1)
