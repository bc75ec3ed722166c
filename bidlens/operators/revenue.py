"""Deduplicated auction outcomes and the revenue metrics derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.codes import IMPRESSION
from bidlens.functions.times import HOUR_MS
from bidlens.functions.values import finite_or_null, sum_or_zero
from bidlens.operators.bids import has_demand_winner
from bidlens.operators.joins import MAX_HOT_LABELS, join_null_safe
from bidlens.operators.requests import event_day_column, is_ad_request
from bidlens.operators.sampling import SEED, sample_traffic
from bidlens.schema import BOOLEAN, DATE, DOUBLE, LONG, struct_of

OUTCOME_SCHEMA = struct_of(
    sessionId=LONG,
    eventTimestamp=LONG,
    eventDay=DATE,
    publisherId=LONG,
    placmentId=LONG,
    adFormat=LONG,
    floorPrice=DOUBLE,
    won=BOOLEAN,
    adNetworkId=LONG,
    winBid=DOUBLE,
)

# Attribution window: the maximum delay between a win and a matching impression.
IMPRESSION_WINDOW_MS = HOUR_MS

_WINS_PER_SALT = 64
_MAX_SALT_BUCKETS = 1024


def request_outcomes(events: DataFrame) -> DataFrame:
    """Return the floor price and winner of each ad request, including duplicates.

    A mediation win counts as not won.
    """
    won = has_demand_winner()
    return events.filter(is_ad_request()).select(
        "sessionId",
        "eventTimestamp",
        event_day_column(),
        "publisherId",
        F.col("networkInstancePlacementId").alias("placmentId"),
        "adFormat",
        finite_or_null(F.col("floorPrice")).alias("floorPrice"),
        won.eqNullSafe(True).alias("won"),
        F.when(won, F.col("adNetworkId")).alias("adNetworkId"),
        F.when(won, finite_or_null(F.col("winBid"))).alias("winBid"),
    )


def auction_outcomes(events: DataFrame) -> DataFrame:
    """Deduplicate `request_outcomes` so that a redelivered request counts as one auction."""
    return request_outcomes(events).distinct()


def daily_revenue(auctions: DataFrame) -> DataFrame:
    """Aggregate the fill rate and winning bids per UTC event date."""
    return auctions.groupBy("eventDay").agg(
        F.count("*").alias("requests"),
        F.count_if("won").alias("wins"),
        (F.count_if("won") / F.count("*")).alias("fillRate"),
        sum_or_zero(F.col("winBid")).alias("winBidSum"),
        F.avg("winBid").alias("meanWinBid"),
    )


def sampled_daily_revenue(
    events: DataFrame, fraction: float, seed: int = SEED
) -> DataFrame:
    """Estimate `daily_revenue` from a ``fraction`` of the auctions, shuffling only the sample.

    Days with no sampled auctions still appear, with zero totals.
    """
    days = events.filter(is_ad_request()).select(event_day_column()).distinct()
    sampled = daily_revenue(auction_outcomes(sample_traffic(events, fraction, seed)))
    requests, wins, win_bid_sum = (
        F.coalesce(name, F.lit(0)) * (1 / fraction)
        for name in ("requests", "wins", "winBidSum")
    )
    return join_null_safe(days, sampled, ["eventDay"], "left").select(
        "eventDay",
        F.rint(requests).cast("long").alias("requests"),
        F.rint(wins).cast("long").alias("wins"),
        "fillRate",
        win_bid_sum.alias("winBidSum"),
    )


def impression_revenue(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated billable impressions and their revenue per day and publisher."""
    gross = finite_or_null(F.col("iaGross")).alias("gross")
    impressions = (
        events.filter((F.col("eventType") == IMPRESSION) & F.col("billable"))
        .select("sessionId", "eventTimestamp", "publisherId", gross)
        .distinct()
    )
    return (
        impressions.groupBy(event_day_column(), "publisherId")
        .agg(
            F.count("*").alias("impressions"),
            sum_or_zero(F.col("gross")).alias("revenue"),
        )
        .withColumn("ecpm", F.expr("1000 * revenue / impressions"))
    )


def match_impressions(wins: DataFrame, impressions: DataFrame) -> DataFrame:
    """Join each win to its auction's impressions within the following hour, adding ``delayMs``.

    The join key includes the win's hour bucket, which spreads a heavily reused auction ID across
    tasks and limits comparisons to events that are close in time. Wins with hot keys are also
    salted, and their impressions are replicated to every salt bucket.
    """
    join_keys = ["sessionId", "_win_hour"]
    win_hour = f"eventTimestamp div {IMPRESSION_WINDOW_MS}"
    keyed_wins = wins.withColumn("_win_hour", F.expr(win_hour))
    keyed_impressions = impressions.selectExpr(
        "sessionId",
        "eventTimestamp AS _shown_at",
        f"explode(array({win_hour}, {win_hour} - 1)) AS _win_hour",
    )
    required_salts = F.least(
        F.ceil(F.count("*") / _WINS_PER_SALT), F.lit(_MAX_SALT_BUCKETS)
    ).alias("_salts")
    skewed_keys = keyed_wins.groupBy(join_keys).agg(required_salts).filter("_salts > 1")
    hot_keys = F.broadcast(
        skewed_keys.orderBy(F.desc("_salts"), *join_keys).limit(MAX_HOT_LABELS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        keyed_wins.join(hot_keys, join_keys, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(*wins.columns), num_salts))
        .join(
            keyed_impressions.join(hot_keys, join_keys, "left").withColumn(
                "_salt", all_salts
            ),
            [*join_keys, "_salt"],
        )
        .select(*wins.columns, F.expr("_shown_at - eventTimestamp AS delayMs"))
        .filter(F.col("delayMs").between(0, IMPRESSION_WINDOW_MS))
    )
