"""Data quality checks for raw log defects that data preparation would silently ignore."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.times import event_day
from bidlens.functions.values import finite_or_null, is_finite, lenient_int
from bidlens.operators.bids import has_demand_winner
from bidlens.operators.requests import is_ad_request
from bidlens.schema import EVENT_IDENTITY, LOG_SCHEMA, check_schema


def validate_auction_log(events: DataFrame) -> DataFrame:
    """Count the total events and the events with each type of defect, per day partition.

    Raises `SchemaMismatch` if a declared field is missing or has the wrong type, so ``events``
    should be read with the schema stored in its files.
    """
    check_schema(events.schema, LOG_SCHEMA)
    day = event_day(F.col("eventTimestamp"))
    age = F.col("age")
    defects = {
        "noSession": F.isnull("sessionId"),
        "noKind": F.isnull("eventType") | F.isnull("sdkEvent"),
        "noTime": day.isNull(),
        "otherDay": day != F.col("day"),
        "badAge": (age != "") & lenient_int(age).isNull(),
        "badPrice": _is_invalid_price("floorPrice")
        | _is_invalid_price("clearPrice")
        | _is_invalid_price("winBid"),
        "badBid": F.exists("bids.networkId", F.isnull)
        | F.exists("bids.responseStatus", F.isnull),
    }
    return (
        events.withColumns(defects)
        .groupBy("day")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(name).alias(name) for name in defects),
            (F.count("*") - F.count_distinct(F.struct(*EVENT_IDENTITY))).alias(
                "repeats"
            ),
        )
    )


def winner_audit(events: DataFrame) -> DataFrame:
    """Check each won request against the rule that the highest bid above the floor wins."""
    losing_prices = F.zip_with(
        "bids.responseStatus",
        "bids.price",
        lambda status, price: F.when(status == "LostOnPrice", finite_or_null(price)),
    )
    winning_bid = F.col("winBid")
    verdict = (
        F.when(winning_bid.isNull(), "no_price")
        .when(winning_bid < F.col("floorPrice"), "below_floor")
        .when(winning_bid < F.col("runnerUp"), "outbid")
        .otherwise("ok")
    )
    return (
        events.filter(is_ad_request() & has_demand_winner())
        .select(
            "sessionId",
            "adNetworkId",
            *(
                finite_or_null(F.col(name)).alias(name)
                for name in ("floorPrice", "winBid")
            ),
            F.array_max(losing_prices).alias("runnerUp"),
        )
        .withColumn("verdict", verdict)
    )


def _is_invalid_price(price_col: str) -> Column:
    return (F.col(price_col) < 0) | ~is_finite(F.col(price_col))
