"""Approximate statistics from mergeable sketches, whose size doesn't grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.columns import quoted, unpivot_features
from bidlens.operators.bids import flat_responses
from bidlens.operators.joins import (
    BROADCAST_ROWS,
    fill_missing_features,
    join_null_safe,
)
from bidlens.operators.ordering import QUARTILES
from bidlens.operators.profiling import DESCRIPTION_COLUMNS, moments, quartile_fences
from bidlens.schema import CATEGORY_COLUMNS, NETWORK, NUMERIC_FEATURES, PRICE
from bidlens.sources.workspace import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Distinct counts are exact up to 2**DISTINCT_PRECISION, with a 0.8% standard error beyond that.
DISTINCT_PRECISION = 14

# Above this many sketch groups per task, Spark falls back to sort-based aggregation.
_SKETCHES_PER_TASK = 127


def describe_features_approx(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute exact moments and approximate quartiles per numeric feature in a single pass."""
    values = df.select(unpivot_features(features, "value", "double"))
    summary = values.groupBy("feature").agg(
        *moments("value"), *_approximate_quartiles("value")
    )
    return fill_missing_features(summary, features, zero=["count"]).select(
        *DESCRIPTION_COLUMNS
    )


def price_fences_approx(
    bids: DataFrame, by: Sequence[str] = (NETWORK, "adFormat")
) -> DataFrame:
    """Compute approximate price quartiles and Tukey fences per group, with exact outlier counts.

    Every row in ``bids`` must have a price. Scans ``bids`` twice.
    """
    low, high = quartile_fences()
    quartiles = bids.groupBy(*by).agg(
        F.count("*").alias("pricedRows"), *_approximate_quartiles(PRICE)
    )
    # Sketch results depend on merge order, so materialize the fences before using them.
    fences = materialize(quartiles.withColumns({"lowFence": low, "highFence": high}))
    if fences.count() <= BROADCAST_ROWS:
        fences = F.broadcast(fences)
    is_outlier = ~F.col(PRICE).between(F.col("lowFence"), F.col("highFence"))
    joined_df = join_null_safe(bids.select(*by, PRICE), fences, by)
    return joined_df.groupBy(fences.columns).agg(
        F.count_if(is_outlier).alias("outliers")
    )


def window_vocabulary_sizes(
    events: DataFrame, days: int, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Estimate each feature's cardinality over a trailing window ending on each day of the log.

    The log is scanned once to build one sketch per day and feature, and only sketches are shuffled.
    Theta sketches keep the smallest hashes, so they are unaffected by row order and duplicates.
    """

    def build_sketch(name: str) -> Column:
        # Add a prefix so that empty strings are counted; the sketch would otherwise skip them.
        label = f"concat('=', {quoted(name)})"
        return F.expr(
            f"theta_sketch_agg({label}, {DISTINCT_PRECISION}) AS {quoted(name)}"
        )

    daily_sketches = (
        flat_responses(events, "day").groupBy("day").agg(*map(build_sketch, features))
    )
    run_dates = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
    merged_sketch = F.theta_union_agg("sketch", DISTINCT_PRECISION)
    estimates = (
        daily_sketches.select("day", unpivot_features(features, "sketch", "binary"))
        .withColumn("runDate", run_dates)
        .groupBy("runDate", "feature")
        .agg(F.theta_sketch_estimate(merged_sketch).alias("labels"))
    )
    rebuild_dates = events.select(F.date_add("day", 1).alias("runDate")).distinct()
    date_feature_grid = rebuild_dates.withColumn(
        "feature", F.explode(F.lit(list(features)))
    )
    return date_feature_grid.join(estimates, ["runDate", "feature"], "left").fillna(
        0, ["labels"]
    )


def frequent_labels_approx(
    df: DataFrame, min_support: float = 0.01, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Find labels in at least a ``min_support`` fraction of rows, in one pass with fixed memory.

    The frequency error is at most a tenth of that threshold, and labels just below it may also be
    returned. Each feature's labels are hashed into buckets, whose sketches merge in separate tasks.
    """
    relaxed_support = 0.75 * min_support
    k = math.ceil(2 / min_support)
    max_tracked = math.ceil(30 / min_support)
    num_buckets = max(_SKETCHES_PER_TASK // len(features), 1)
    values = df.select(unpivot_features(features))
    top_k_df = values.groupBy(
        "feature", F.pmod(F.hash("label"), F.lit(num_buckets))
    ).agg(
        F.expr(f"approx_top_k(label, {k}, {max_tracked}) AS top"),
        F.count("*").alias("rows"),
    )
    return (
        top_k_df.withColumn(
            "rowCount", F.sum("rows").over(Window.partitionBy("feature"))
        )
        .selectExpr("feature", "inline(top) AS (label, frequency)", "rowCount")
        .filter(
            F.isnotnull("label")
            & (F.col("frequency") >= relaxed_support * F.col("rowCount"))
        )
    )


def _approximate_quartiles(column: str) -> list[Column]:
    quartiles = F.percentile_approx(column, list(QUARTILES.values()), QUANTILE_ACCURACY)
    return [quartiles[i].alias(name) for i, name in enumerate(QUARTILES)]
