"""Backtest the models' floor prices and request throttling against logged auctions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.hashing import fingerprint
from bidlens.models.decisions import Marketplace, throttle_requests, with_best_floor
from bidlens.models.scoring import predict_offers, predict_price, predict_status
from bidlens.operators.floors import (
    CANDIDATE_FLOORS,
    offer_price,
    sales_figures,
    two_best_offers,
)
from bidlens.operators.joins import join_null_safe
from bidlens.schema import CONTEXT_COLUMNS, FLOOR, NETWORK
from bidlens.sources.workspace import materialize, stage_scope

_AUCTION_KEY = ("_auction_high", "_auction_low")
_GROUP_COLUMNS = ("eventDay", "policy")


def replay_auctions(
    bids: DataFrame, market: Marketplace, floors: Sequence[float] = CANDIDATE_FLOORS
) -> DataFrame:
    """Compute daily calls, fill rate and revenue under three policies, assuming unchanged bids.

    ``logged`` is the baseline, ``floor`` applies the floor chosen by the models, and
    ``floor_throttle`` also drops the calls they would throttle at that floor. An auction consists
    of the responses that share a session id, day and request context.
    """
    key_exprs = fingerprint(["sessionId", "eventDay", *CONTEXT_COLUMNS], _AUCTION_KEY)
    with stage_scope() as materialize_result:
        responses = materialize(
            bids.filter(F.isnotnull("sessionId")).select("*", *key_exprs)
        )
        decisions = materialize_result(
            _with_policy_decisions(responses, market, floors)
        )

    auction_cols = [
        *_AUCTION_KEY,
        "eventDay",
        "auctionTypeInt",
        "loggedFloor",
        "chosenFloor",
    ]
    unthrottled_expr = "stack(2, 'logged', nvl(loggedFloor, 0D), 'floor', chosenFloor) AS (policy, floor)"
    throttled_expr = "stack(1, 'floor_throttle', chosenFloor) AS (policy, floor)"
    sent_df = decisions.withColumn("offer", F.when(F.col("send"), F.col("offer")))
    # Aggregate by auction first, so only the aggregated rows are replicated for each policy.
    auctions = two_best_offers(decisions, auction_cols).selectExpr(
        "*", unthrottled_expr
    )
    auctions = auctions.union(
        two_best_offers(sent_df, auction_cols).selectExpr("*", throttled_expr)
    )
    sales = auctions.groupBy(*_GROUP_COLUMNS).agg(*sales_figures(F.col("floor")))
    metric_cols = ["auctions", "calls", "filled", "fillRate", "revenue"]
    return join_null_safe(
        sales, _count_network_calls(decisions), _GROUP_COLUMNS
    ).select(*_GROUP_COLUMNS, *metric_cols)


def _count_network_calls(decisions: DataFrame) -> DataFrame:
    """Count calls per day and policy, counting each network at most once per auction."""
    calls = decisions.groupBy(*_AUCTION_KEY, "eventDay", NETWORK).agg(
        F.expr("any(send) AS send")
    )
    daily_counts = calls.groupBy("eventDay").agg(
        F.count(NETWORK).alias("made"),
        F.expr(f"count({NETWORK}) FILTER (WHERE send) AS sent"),
    )
    unpivot_expr = "stack(3, 'logged', made, 'floor', made, 'floor_throttle', sent) AS (policy, calls)"
    return daily_counts.selectExpr("eventDay", unpivot_expr)


def _with_policy_decisions(
    responses: DataFrame, market: Marketplace, floors: Sequence[float]
) -> DataFrame:
    """Return each response's offer, its auction's ``chosenFloor`` and its ``send`` flag."""
    contexts = responses.select(*_AUCTION_KEY, *CONTEXT_COLUMNS).distinct()
    offers = predict_offers(
        contexts, _AUCTION_KEY, market.networks, market.models, floors
    )
    best_floors = with_best_floor(offers, floors).select(*_AUCTION_KEY, "chosenFloor")
    joined_df = responses.join(
        best_floors.hint("shuffle_hash"), list(_AUCTION_KEY)
    ).withColumns(
        {
            "loggedFloor": F.col(FLOOR),
            FLOOR: F.col("chosenFloor"),
            "offer": offer_price(),
        }
    )
    scored_df = predict_status(
        market.status_model, predict_price(market.price_model, joined_df)
    )
    columns = [
        "eventDay",
        "auctionTypeInt",
        "loggedFloor",
        "chosenFloor",
        NETWORK,
        "offer",
        "send",
    ]
    return throttle_requests(scored_df).select(*_AUCTION_KEY, *columns)
