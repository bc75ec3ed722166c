"""Report and decision tests on small datasets with manually computed expected results."""

import math
from datetime import timedelta

from bidlens.codes import STATUS_CODES
from bidlens.models.replay import replay_auctions
from bidlens.operators import networks, quality, revenue, vocabulary
from bidlens.operators.bids import auction_bids
from bidlens.schema import LOG_SCHEMA, NETWORK, PRICE, STATUS
from tests.builders import DAY, NOON_MS, bid, event, frame, impression, table
from tests.comparison import assert_same_rows

WON, LOST, NO_BID = (STATUS_CODES[status] for status in ("Won", "LostOnPrice", "NoBid"))


def test_winner_audit(spark):
    events = [
        event(
            sessionId=1,
            bids=[bid(2, 2.0, "LostOnPrice"), bid(3, 9.0, "BlockedCategory")],
        ),
        event(
            sessionId=2,
            bids=[bid(2, 2.5, "LostOnPrice"), bid(3, math.nan, "LostOnPrice")],
        ),
        event(sessionId=3, winBid=0.4, bids=[bid(2, 2.5, "LostOnPrice")]),
        event(sessionId=4, winBid=math.inf),
        event(sessionId=5, winnerBidderGroup="MEDIATION"),
    ]
    audit_df = quality.winner_audit(frame(spark, events, LOG_SCHEMA))
    expected = [
        (1, 2.0, "ok"),
        (2, 2.5, "outbid"),
        (3, 2.5, "below_floor"),
        (4, None, "no_price"),
    ]
    assert_same_rows(audit_df.select("sessionId", "runnerUp", "verdict"), expected)


def test_impression_revenue(spark):
    events = [
        *[impression(1, NOON_MS, billable=True, iaGross=0.004)] * 2,
        impression(2, NOON_MS, billable=True, iaGross=math.nan),
        impression(3, NOON_MS, billable=False, iaGross=1.0),
        event(billable=True, iaGross=1.0),
    ]
    actual_df = revenue.impression_revenue(frame(spark, events, LOG_SCHEMA))
    assert_same_rows(actual_df, [(DAY, 5, 2, 0.004, 2.0)])


def test_response_status_mix(spark):
    rows = [(1, "DE", 2, code) for code in (*range(12), 0, None)]
    schema = f"{NETWORK} long, actualCountryCode string, adFormat long, {STATUS} int"
    bids_df = table(spark, rows, schema)
    expected = [(1, "DE", 2, 14, 2, 1, 1, 4, 3, 1, 1, 1, 8 / 14)]
    assert_same_rows(networks.response_status_mix(bids_df), expected)


def test_network_price_drift(spark):
    days = [DAY - timedelta(days_ago) for days_ago in (3, 2, 0)]
    rows = [
        (days[0], 8.0, WON),
        (days[1], 2.0, LOST),
        (days[1], None, NO_BID),
        (days[2], 3.0, WON),
    ]
    schema = f"{NETWORK} long, eventDay date, {PRICE} double, {STATUS} int"
    expected = [
        (1, days[0], 1, 1.0, 8.0, 0, None, None, None),
        (1, days[1], 2, 0.5, 2.0, 1, 1.0, 8.0, 0.25),
        (1, days[2], 1, 1.0, 3.0, 2, 0.5, 2.0, 1.5),
    ]
    bids_df = table(spark, ((1, *row) for row in rows), schema)
    assert_same_rows(networks.network_price_drift(bids_df, days=2), expected)


def test_vocabulary_changes_and_unseen_labels(spark):
    old_df, new_df = (
        table(spark, zip(c), "city string") for c in ("aaabbc", [*"aaaccdd", None])
    )
    vocabularies = (
        vocabulary.category_vocabulary(df, ["city"]) for df in (old_df, new_df)
    )
    expected = [
        ("a", 0, 0, 3, 3, "same"),
        ("b", 1, None, 2, 0, "removed"),
        ("c", 2, 1, 1, 2, "moved"),
        ("d", None, 2, 0, 2, "added"),
    ]
    assert_same_rows(
        vocabulary.vocabulary_changes(*vocabularies).drop("feature"), expected
    )
    rates_df = vocabulary.unseen_label_rates(new_df, old_df, ["city"])
    assert_same_rows(rates_df, [("city", 8, 1, 2, 1, 3 / 8)])
