"""Reports on revenue, networks and floor prices."""

from pyspark.sql import DataFrame, SparkSession

from bidlens.operators import floors, networks, revenue
from bidlens.queries.inputs import load_flat_bids, load_responses
from bidlens.schema import NETWORK, PRICE, STATUS
from bidlens.sources.event_log import LOOKBACK_DAYS
from bidlens.sources.tables import read_events


def auction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned record per auction, with its floor price and winner."""
    return revenue.auction_outcomes(read_events(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fill rate and winning bids by day."""
    return revenue.daily_revenue(auction_outcomes(spark, data_dir))


def sampled_daily_revenue(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Estimate daily requests, wins and revenue from a traffic sample."""
    return revenue.sampled_daily_revenue(read_events(spark, data_dir), fraction)


def impression_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billable impressions and their revenue by publisher and day."""
    return revenue.impression_revenue(read_events(spark, data_dir))


def network_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response count, win share and mean bid per network and hour of day."""
    return networks.network_hour_summary(
        load_flat_bids(spark, data_dir, NETWORK, "hour", PRICE, STATUS)
    )


def response_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response status distribution per network, country and ad format."""
    bids = load_responses(
        spark, data_dir, NETWORK, "actualCountryCode", "adFormat", STATUS
    )
    return networks.response_status_mix(bids)


def network_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each network's daily price drift against the preceding training window."""
    bids = load_responses(spark, data_dir, NETWORK, "eventDay", PRICE, STATUS)
    return networks.network_price_drift(bids, LOOKBACK_DAYS)


def static_floor_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each placement's fill rate and winning price, and whether its floor is static."""
    return floors.static_floor_placements(auction_outcomes(spark, data_dir))


def floor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest static floors per placement, reporting fill rate, revenue and the best floor."""
    return floors.floor_backtest(
        load_responses(spark, data_dir, *floors.AUCTION, PRICE, STATUS)
    )
