"""Queries that apply the data directory's saved models to the log and to incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.codes import STATUS_CODES
from bidlens.concurrency import run_concurrently
from bidlens.models import decisions, evaluation, replay, scoring
from bidlens.models.decisions import Marketplace
from bidlens.models.scoring import PRICE_TARGET, STATUS_TARGET
from bidlens.models.store import ModelStore
from bidlens.operators.bids import filter_priced_bids, filter_known_status
from bidlens.operators.sampling import ensure_parallelism
from bidlens.plans.scoring import run_scoring
from bidlens.plans.training import clean_priced_bids
from bidlens.queries.inputs import load_responses
from bidlens.schema import NETWORK, PRICE, STATUS
from bidlens.sources.tables import (
    NETWORKS,
    REQUESTS,
    read_events,
    read_networks,
    read_requests,
    table_path,
)
from bidlens.sources.workspace import work_folder


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged response with the current price model."""
    model = ModelStore(spark, data_dir).current(PRICE_TARGET)
    scored = scoring.predict_price(model, load_responses(spark, data_dir))
    return scored.select("sessionId", "eventDay", NETWORK, PRICE, "predictedPrice")


def predict_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each logged response's most likely status and its bid and no-bid probabilities."""
    no_bid_probability = F.col("probabilities")[STATUS_CODES["NoBid"]].alias(
        "noBidProbability"
    )
    return _with_status_scores(load_responses(spark, data_dir), data_dir).select(
        "sessionId",
        "eventDay",
        NETWORK,
        STATUS,
        "likelyStatus",
        "bidProbability",
        no_bid_probability,
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily error metrics for every saved price model on the logged bids."""
    store = ModelStore(spark, data_dir)
    versions = store.versions(PRICE_TARGET)
    loaded = run_concurrently(spark, store.load, versions)
    models = {
        version.model_id: model for version, model in zip(versions, loaded, strict=True)
    }
    return evaluation.compare_price_models(
        models, filter_priced_bids(load_responses(spark, data_dir))
    )


def status_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current status model's confusion matrix on the logged responses."""
    bids = filter_known_status(load_responses(spark, data_dir))
    return evaluation.status_confusion(_with_status_scores(bids, data_dir))


def bid_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted bid probability with the observed bid rate for each network."""
    bids = filter_known_status(load_responses(spark, data_dir))
    return evaluation.bid_probability_calibration(_with_status_scores(bids, data_dir))


def feature_knockout_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the current price model's error with each feature masked as unknown in turn."""
    model = ModelStore(spark, data_dir).current(PRICE_TARGET)
    bids = clean_priced_bids(read_events(spark, data_dir))
    return evaluation.feature_knockout_importance(model, bids)


def throttle_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest throttling, comparing calls saved with wins lost per network and price threshold."""
    model = ModelStore(spark, data_dir).current(PRICE_TARGET)
    scored = scoring.predict_price(model, load_responses(spark, data_dir))
    return decisions.throttle_backtest(_with_status_scores(scored, data_dir))


def replay_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each logged day's calls, fill rate and revenue with model floors and throttling."""
    market = Marketplace.load(
        ModelStore(spark, data_dir), read_networks(spark, data_dir)
    )
    return replay.replay_auctions(load_responses(spark, data_dir), market)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether and how much each demand network will bid on each incoming request."""
    requests_path = table_path(data_dir, REQUESTS)
    networks_path = table_path(data_dir, NETWORKS)
    output_dir = f"{work_folder(spark, 'scoring')}/scores"
    return run_scoring(spark, requests_path, networks_path, data_dir, output_dir)


def throttle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each incoming request and network whether the call justifies its cost."""
    throttled = decisions.throttle_requests(
        decisions.score_requests(*_load_serving_inputs(spark, data_dir))
    )
    return throttled.drop("eventTimestamp", "floorPrice", "likelyStatus")


def explore_exploit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the predicted price to 95% of incoming requests and a random price to the rest."""
    assignments = decisions.explore_exploit(
        decisions.score_requests(*_load_serving_inputs(spark, data_dir))
    )
    return assignments.select(
        "sessionId", "networkId", "predictedPrice", "arm", "usedPrice"
    )


def choose_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the floor price that maximizes expected revenue for each incoming request."""
    return decisions.choose_floor(*_load_serving_inputs(spark, data_dir))


def plan_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each incoming request's optimal floor and the networks to call at that floor."""
    return decisions.plan_calls(*_load_serving_inputs(spark, data_dir))


def _with_status_scores(bids: DataFrame, model_dir: str) -> DataFrame:
    model = ModelStore(bids.sparkSession, model_dir).current(STATUS_TARGET)
    return scoring.predict_status(model, bids)


def _load_serving_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Marketplace]:
    market = Marketplace.load(
        ModelStore(spark, data_dir), read_networks(spark, data_dir)
    )
    return ensure_parallelism(read_requests(spark, data_dir)), market
