"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from bidlens.models.store import ModelStore
from bidlens.operators import bids, revenue
from bidlens.sources.tables import read_events


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_flattening_uses_one_scan_one_shuffle_and_no_python_udfs(
    spark, small_dir, plan_of
):
    plan = plan_of(bids.all_bids(read_events(spark, small_dir)))
    assert (
        extract_operators(plan).count("Scan")
        == extract_operators(plan).count("Exchange")
        == 1
    )
    assert "Python" not in plan
    assert "EqualTo(eventType,AD_REQUEST)" in plan


def test_flattening_prunes_unused_columns_and_nested_fields(spark, small_dir, plan_of):
    plan = plan_of(bids.all_bids(read_events(spark, small_dir)))
    assert "userAgent" not in plan
    assert "advertiserDomain" not in plan


def test_daily_revenue_prunes_bids_column(spark, small_dir, plan_of):
    auctions_df = revenue.auction_outcomes(read_events(spark, small_dir))
    assert "bids" not in plan_of(revenue.daily_revenue(auctions_df))


@pytest.mark.parametrize("flatten", [bids.all_bids, bids.auction_bids])
def test_request_context_is_shuffled_before_exploding_responses(
    spark, small_dir, plan_of, flatten
):
    operators = extract_operators(plan_of(flatten(read_events(spark, small_dir))))
    assert operators.index("Exchange") < operators.index("Generate")
