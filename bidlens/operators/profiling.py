"""Summary statistics, feature scaling and outlier removal for the flattened bids."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import fractional_columns, quoted, unpivot_features
from bidlens.operators.joins import fill_missing_features, join_null_safe
from bidlens.operators.ordering import QUARTILES, exact_quantiles
from bidlens.operators.vocabulary import aggregate_by_label
from bidlens.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES, PRICE
from bidlens.sources.workspace import stage_scope

# A price is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5
_FENCE_DECIMALS = 9

DESCRIPTION_COLUMNS = ("feature", "count", "mean", "std", "min", *QUARTILES, "max")


class Scaling(NamedTuple):
    """A column's mean and sample standard deviation. A ``std`` of 0 scales every value to 0."""

    mean: float
    std: float


def missing_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column, along with the total row count."""
    fractional_cols = fractional_columns(df.schema)

    def count_missing_sql(name: str) -> str:
        column = quoted(name)
        is_missing = (
            f"isnull({column}) OR isnan({column})"
            if name in fractional_cols
            else f"isnull({column})"
        )
        return f"count_if({is_missing}) AS {column}"

    counts = df.selectExpr(*map(count_missing_sql, df.columns), "count(*) AS rowCount")
    return counts.select(unpivot_features(df.columns, "missing", "bigint"), "rowCount")


def moments(column: str) -> list[Column]:
    """Return the ``count``, ``mean``, sample ``std``, ``min`` and ``max`` aggregates of a column."""
    return [
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    ]


def describe_features(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute summary statistics and exact quartiles per numeric feature. Scans ``df`` twice."""
    values = df.select(unpivot_features(features, "value", "double"))
    quartiles = exact_quantiles(values, "value", QUARTILES, by=["feature"])
    summary = (
        values.groupBy("feature").agg(*moments("value")).join(quartiles, "feature")
    )
    return fill_missing_features(summary, features, zero=["count"]).select(
        *DESCRIPTION_COLUMNS
    )


def fit_scaling(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> dict[str, Scaling]:
    """Fit scaling parameters for numeric or boolean features. Undefined statistics default to 0."""
    if not features:
        return {}
    # Merging partial aggregates can give a constant column a tiny nonzero standard deviation.
    stats_template = "array(avg({0}), if(min({0}) < max({0}), stddev_samp({0}), 0))"
    stats_row = df.selectExpr(
        *(stats_template.format(f"double({quoted(c)})") for c in features)
    ).first()
    return {
        name: Scaling(
            *(x if x is not None and math.isfinite(x) else 0.0 for x in mean_and_std)
        )
        for name, mean_and_std in zip(features, stats_row, strict=True)
    }


def standardize(df: DataFrame, scaling: Mapping[str, Scaling]) -> DataFrame:
    """Add a z-score column named ``<feature>Z`` for each feature in ``scaling``."""
    return df.withColumns(
        {
            f"{name}Z": (F.col(name).cast("double") - mean) / std if std else F.lit(0.0)
            for name, (mean, std) in scaling.items()
        }
    )


def quartile_fences(multiplier: float = IQR_MULTIPLIER) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, computed from the ``p25`` and ``p75`` columns."""
    margin = multiplier * (F.col("p75") - F.col("p25"))
    return F.col("p25") - margin, F.col("p75") + margin


class Fences(NamedTuple):
    """Inclusive bounds for non-outlier values. Both are None if there were no values."""

    low: float | None = None
    high: float | None = None

    def exclude(self, value: Column) -> Column:
        """Return whether a value is strictly outside the bounds, or false if it is null."""
        return F.coalesce(
            ~value.between(F.lit(self.low), F.lit(self.high)), F.lit(False)
        )


def outlier_fences(
    df: DataFrame, column: str = PRICE, multiplier: float = IQR_MULTIPLIER
) -> Fences:
    """Compute Tukey fences from a column's exact quartiles.

    Fences are rounded to nine decimals so floating-point error doesn't exclude a boundary price.
    """
    fences = [F.round(fence, _FENCE_DECIMALS) for fence in quartile_fences(multiplier)]
    with stage_scope():
        return Fences(*exact_quantiles(df, column, QUARTILES).select(fences).first())


def remove_outliers(
    df: DataFrame, column: str = PRICE, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Drop rows outside the `outlier_fences` of ``df``, keeping nulls. Scans ``df`` twice."""
    return df.filter(~outlier_fences(df, column, multiplier).exclude(F.col(column)))


def price_by_feature(bids: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean, standard deviation and exact median of the price per feature and label.

    Every row in ``bids`` must have a price. Scans ``bids`` twice.
    """
    keys = ["feature", "label"]
    prices = bids.select(unpivot_features(features), PRICE)
    summary = prices.groupBy(keys).agg(
        F.count("*").alias("pricedRows"),
        F.avg(PRICE).alias("meanPrice"),
        F.stddev_samp(PRICE).alias("stdPrice"),
    )
    return join_null_safe(
        summary, exact_quantiles(prices, PRICE, {"medianPrice": 0.5}, keys), keys
    )


def feature_price_association(
    bids: DataFrame, features: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Compute the fraction of price variance explained by each feature alone (eta squared).

    ``adjusted`` penalizes high-cardinality features, whose rare labels explain variance by chance.
    Every row in ``bids`` must have a price. Scans ``bids`` twice.
    """
    row_count, mean, std, min_price, max_price = bids.agg(*moments(PRICE)).first()
    total_sum_squares = std**2 * (row_count - 1) if min_price != max_price else None

    group_sum_squares = F.sum(F.col(PRICE) - (mean or 0.0)) ** 2 / F.count("*")
    label_stats = aggregate_by_label(bids, features, group_sum_squares.alias("squares"))
    between_group_stats = label_stats.groupBy("feature").agg(
        F.count("*").alias("groupCount"),
        F.expr("if(count(*) > 1, sum(squares), 0) AS squares"),
    )
    eta_squared = F.try_divide("squares", F.lit(total_sum_squares).cast("double"))
    adjusted = 1 - F.try_divide(
        (1 - eta_squared) * (row_count - 1), row_count - F.col("groupCount")
    )
    return fill_missing_features(
        between_group_stats, features, zero=["groupCount"]
    ).select(
        "feature",
        "groupCount",
        eta_squared.alias("explained"),
        adjusted.alias("adjusted"),
    )
