"""Tests for ranking, quantiles and the profiling built on them, against in-memory sorting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidlens.operators import profiling
from bidlens.operators.ordering import exact_quantiles, number_rows
from bidlens.schema import DOUBLE, LONG, PRICE, TEXT, struct_of
from bidlens.sources.files import small_table
from tests.comparison import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("unmerged_partitions")

SCHEMA = struct_of(id=LONG, group=TEXT, value=DOUBLE)


def make_prices_df(spark, prices):
    return small_table(spark, zip(prices), struct_of(actualBidPrice=DOUBLE))


@pytest.fixture(scope="module")
def skewed_rows():
    """Build skewed rows: most belong to one group, and about a third share the same value."""
    rng = np.random.default_rng(3)
    groups = ["hot"] * 900 + [None] * 50 + ["pair"] * 2 + ["single"]
    values = np.where(rng.random(len(groups)) < 0.33, 1.0, rng.normal(size=len(groups)))
    return list(zip(range(len(groups)), groups, values.tolist(), strict=True))


def test_rows_are_numbered_across_range_partitions(spark, skewed_rows):
    df = small_table(spark, skewed_rows, SCHEMA)
    ranked_df = number_rows(df, "group", [F.desc("value"), "id"], "rank", groups=4)
    sorted_rows = sorted(skewed_rows, key=lambda row: (-row[2], row[0]))
    expected = [
        (*row, rank)
        for group in {row[1] for row in sorted_rows}
        for rank, row in enumerate(row for row in sorted_rows if row[1] == group)
    ]
    assert_same_rows(ranked_df, expected)


def test_exact_quantiles_match_numpy(spark, skewed_rows):
    quantiles = {"lowest": 0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "highest": 1}
    df = small_table(spark, [*skewed_rows, (-1, "hot", None)], SCHEMA)
    expected = [
        (
            group,
            *np.quantile(
                [v for _, g, v in skewed_rows if g == group], list(quantiles.values())
            ),
        )
        for group in {row[1] for row in skewed_rows}
    ]
    assert_same_rows(exact_quantiles(df, "value", quantiles, by=["group"]), expected)


def test_describe_features_interpolates_quartiles(spark):
    summary_df = profiling.describe_features(
        make_prices_df(spark, [1.0, 2.0, 3.0, 4.0]), [PRICE]
    )
    assert_same_rows(
        summary_df, [(PRICE, 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0)]
    )


def test_describe_features_lists_feature_for_empty_input(spark):
    summary_df = profiling.describe_features(make_prices_df(spark, []), [PRICE])
    assert collect_rows(summary_df) == [(PRICE, 0, *[None] * 7)]


def test_remove_outliers_keeps_nulls_and_prices_on_iqr_bounds(spark):
    inliers = [-0.2, 0.1, 0.1, 0.2, 0.3, 0.3, 0.6, None]
    assert_same_rows(
        profiling.remove_outliers(make_prices_df(spark, [*inliers, -0.21, 0.61])),
        zip(inliers),
    )


def test_remove_outliers_keeps_all_rows_when_prices_are_null(spark):
    assert profiling.remove_outliers(make_prices_df(spark, [None, None])).count() == 2


@pytest.mark.parametrize("training", [[], [3.0], [3.0, 3.0], [0.1] * 88])
def test_zero_variance_feature_scales_to_zero(spark, training):
    scaling = profiling.fit_scaling(make_prices_df(spark, training), [PRICE])
    assert collect_rows(
        profiling.standardize(make_prices_df(spark, [9.0]), scaling)
    ) == [(9.0, 0.0)]


def test_association_is_null_for_zero_variance(spark):
    schema = struct_of(constant=TEXT, unique=LONG, actualBidPrice=DOUBLE)

    def compute_association(*rows):
        df = small_table(spark, rows, schema)
        return profiling.feature_price_association(df, ["constant", "unique"])

    varying_price_df = compute_association(("a", 1, 0.1), ("a", None, 0.7))
    assert_same_rows(
        varying_price_df, [("constant", 1, 0.0, 0.0), ("unique", 2, 1.0, None)]
    )
    constant_price_df = compute_association(("a", 1, 0.1), ("a", None, 0.1))
    assert_same_rows(
        constant_price_df, [("constant", 1, None, None), ("unique", 2, None, None)]
    )
    assert_same_rows(
        compute_association(), [("constant", 0, None, None), ("unique", 0, None, None)]
    )
