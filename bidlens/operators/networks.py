"""Reports on ad network responses and bid prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.statuses import has_status, made_bid
from bidlens.functions.values import finite_or_null
from bidlens.schema import NETWORK, PRICE, STATUS

# Maps each status mix output column to the response statuses it counts.
_STATUS_GROUPS = {
    "wins": ("Won",),
    "belowFloor": ("BelowFloorPrice",),
    "lostOnPrice": ("LostOnPrice",),
    "blocked": (
        "BlockedOnCampaign",
        "BlockedOnCreative",
        "BlockedCategory",
        "BlockedOnCreativeAttribute",
    ),
    "failed": ("HTTPError", "Timeout", "InvalidResponse"),
    "noBid": ("NoBid",),
    "capped": ("Capped",),
}


def network_hour_summary(bids: DataFrame) -> DataFrame:
    """Compute the response count, win rate and mean bid per network and hour of day."""
    wins = F.count_if(has_status("Won"))
    return bids.groupBy(NETWORK, "hour").agg(
        F.count("*").alias("responses"),
        wins.alias("wins"),
        (wins / F.count("*")).alias("winShare"),
        F.avg(finite_or_null(F.col(PRICE))).alias("meanBid"),
    )


def network_clock_hours(responses: DataFrame) -> DataFrame:
    """Aggregate bids, timeouts and prices per network and event-time hour (batch or streaming)."""
    dated_responses = responses.filter(F.isnotnull("eventDay"))
    return dated_responses.groupBy(NETWORK, "eventDay", "hour").agg(
        F.count("*").alias("responses"),
        F.count_if(made_bid()).alias("bids"),
        F.count_if(has_status("Timeout")).alias("timeouts"),
        F.count_if(has_status("NoBid")).alias("noBids"),
        F.avg(PRICE).alias("meanPrice"),
        F.max(PRICE).alias("maxPrice"),
    )


def response_status_mix(bids: DataFrame) -> DataFrame:
    """Compute response status counts and the bid rate per network, country and ad format."""
    return bids.groupBy(NETWORK, "actualCountryCode", "adFormat").agg(
        F.count("*").alias("responses"),
        *(
            F.count_if(has_status(*group)).alias(name)
            for name, group in _STATUS_GROUPS.items()
        ),
        F.count_if(F.isnull(STATUS)).alias("unknownStatus"),
        (F.count_if(made_bid()) / F.count("*")).alias("bidRate"),
    )


def network_price_drift(bids: DataFrame, days: int) -> DataFrame:
    """Compare each network's daily metrics with those of the preceding ``days`` calendar days.

    The baseline is pooled over the whole window. The window runs over daily aggregates, so it
    processes one row per day regardless of a network's volume.
    """
    daily = (
        bids.dropna(subset=[NETWORK, "eventDay"])
        .groupBy(NETWORK, "eventDay")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(made_bid()).alias("bids"),
            F.count(PRICE).alias("prices"),
            F.sum(PRICE).alias("priceSum"),
        )
    )
    lookback = (
        Window.partitionBy(NETWORK)
        .orderBy(F.unix_date("eventDay"))
        .rangeBetween(-days, -1)
    )
    window_sums = {
        c: F.sum(c).over(lookback) for c in ("responses", "bids", "prices", "priceSum")
    }
    return daily.select(
        NETWORK,
        "eventDay",
        "responses",
        F.try_divide("bids", "responses").alias("bidRate"),
        F.try_divide("priceSum", "prices").alias("meanPrice"),
        F.coalesce(window_sums["responses"], F.lit(0)).alias("windowResponses"),
        F.try_divide(window_sums["bids"], window_sums["responses"]).alias(
            "windowBidRate"
        ),
        F.try_divide(window_sums["priceSum"], window_sums["prices"]).alias(
            "windowMeanPrice"
        ),
    ).withColumn("priceRatio", F.try_divide("meanPrice", "windowMeanPrice"))
