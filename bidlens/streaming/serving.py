"""Stateless streaming jobs that score live requests and automatically pick up new models."""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial, reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bidlens.functions.times import event_time
from bidlens.models.decisions import Marketplace, plan_exploring_calls, serve_requests
from bidlens.models.scoring import PRICE_TARGET, predict_offers
from bidlens.models.store import ModelStore, ModelVersion, Release
from bidlens.operators.requests import live_request_features
from bidlens.operators.sampling import SEED
from bidlens.schema import BOOLEAN, DOUBLE, FLOOR, LONG, TEXT, struct_of
from bidlens.sources.commits import CommitLog
from bidlens.sources.files import read_parquet
from bidlens.streaming.control import start_batches

DECISION_SCHEMA = struct_of(
    sessionId=LONG,
    networkId=LONG,
    predictedPrice=DOUBLE,
    bidProbability=DOUBLE,
    arm=TEXT,
    usedPrice=DOUBLE,
    send=BOOLEAN,
)

VERSIONED_SCORE_SCHEMA = struct_of(
    sessionId=LONG,
    eventTimestamp=LONG,
    networkId=LONG,
    modelId=LONG,
    predictedPrice=DOUBLE,
)

PLANNED_CALL_SCHEMA = struct_of(
    sessionId=LONG,
    eventTimestamp=LONG,
    networkId=LONG,
    chosenFloor=DOUBLE,
    predictedPrice=DOUBLE,
    bidProbability=DOUBLE,
    arm=TEXT,
    usedPrice=DOUBLE,
    send=BOOLEAN,
    reason=TEXT,
    priceModelId=LONG,
    statusModelId=LONG,
)

Published = TypeVar("Published", ModelVersion, Release)

_MODEL_CACHE_SIZE = 4


def start_serving(
    requests: DataFrame,
    store: ModelStore,
    networks: Sequence[int],
    decision_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    seed: int = SEED,
) -> StreamingQuery:
    """Append one decision per request and network to a log, using the store's latest models."""
    load_marketplace = lru_cache(1)(partial(Marketplace.of, store, networks=networks))

    def serve_batch(batch: DataFrame) -> DataFrame:
        return serve_requests(
            batch, load_marketplace(store.latest_release()), seed=seed
        )

    return _start_idempotent_append(
        requests, serve_batch, decision_dir, checkpoint_dir, interval
    )


def read_decisions(spark: SparkSession, decision_dir: str) -> DataFrame:
    """Read the decisions committed by `start_serving`."""
    return read_parquet(spark, decision_dir, DECISION_SCHEMA)


def start_versioned_scoring(
    requests: DataFrame,
    store: ModelStore,
    networks: Sequence[int],
    score_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request with the price model version that was active at its event time.

    Requests that have no event time or predate every model get null predictions.
    """
    load = lru_cache(_MODEL_CACHE_SIZE)(store.load)
    keys = ["sessionId", "eventTimestamp"]

    def score_batch(batch: DataFrame) -> DataFrame:
        results = []
        for version, df in _split_by_active_version(
            batch, store.versions(PRICE_TARGET)
        ):
            if version:
                offers = predict_offers(
                    live_request_features(df), keys, networks, [load(version)]
                )
                model_id = F.lit(version.model_id).alias("modelId")
                results.append(offers.select(*keys, model_id, F.inline("offers")))
            else:
                results.append(df.select(*keys, _explode_networks(networks)))
        return _union_with_schema(results, VERSIONED_SCORE_SCHEMA)

    return _start_idempotent_append(
        requests, score_batch, score_dir, checkpoint_dir, interval
    )


def read_versioned_scores(spark: SparkSession, score_dir: str) -> DataFrame:
    """Read the scores written by `start_versioned_scoring`."""
    return read_parquet(spark, score_dir, VERSIONED_SCORE_SCHEMA)


def start_call_planning(
    requests: DataFrame,
    store: ModelStore,
    networks: Sequence[int],
    call_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    seed: int = SEED,
) -> StreamingQuery:
    """Plan each request's floor and network calls with the daily release active at its event time.

    Requests that have no event time or predate every release are sent to all networks at their
    original floor price.
    """
    load = lru_cache(_MODEL_CACHE_SIZE)(
        partial(Marketplace.of, store, networks=networks)
    )

    def plan_batch(batch: DataFrame) -> DataFrame:
        results = []
        for release, df in _split_by_active_version(batch, store.daily_releases()):
            if release:
                ids = {
                    f"{version.target}ModelId": F.lit(version.model_id)
                    for version in release
                }
                results.append(
                    plan_exploring_calls(df, load(release), seed=seed).withColumns(ids)
                )
            else:
                fallback_cols = F.col(FLOOR).alias("chosenFloor"), F.lit(True).alias(
                    "send"
                )
                results.append(
                    df.select("*", _explode_networks(networks), *fallback_cols)
                )
        return _union_with_schema(results, PLANNED_CALL_SCHEMA)

    return _start_idempotent_append(
        requests, plan_batch, call_dir, checkpoint_dir, interval
    )


def read_planned_calls(spark: SparkSession, call_dir: str) -> DataFrame:
    """Read the planned calls written by `start_call_planning`."""
    return read_parquet(spark, call_dir, PLANNED_CALL_SCHEMA)


def _start_idempotent_append(
    requests: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and append the output exactly once.

    A retry keeps the committed output, even if the models have since changed.
    """
    commit_log = CommitLog(requests.sparkSession, output_dir, depth=0)

    def append_batch(batch: DataFrame, batch_name: str) -> None:
        commit_log.add_once(
            batch_name, lambda path: transform(batch).write.parquet(path)
        )

    return start_batches(requests, append_batch, checkpoint_dir, interval)


def _split_by_active_version(
    requests: DataFrame, versions: Sequence[Published]
) -> Iterator[tuple[Published | None, DataFrame]]:
    """Split requests by the version that was active at their event time.

    Yields ``None`` with the unmatched requests first, then each version that has requests.
    """
    event_ts = event_time(F.col("eventTimestamp"))
    candidates = [
        F.when(event_ts >= version.published_at, i)
        for i, version in enumerate(versions)
    ]
    active_index = F.coalesce(*reversed(candidates), F.lit(-1))
    yield None, requests.filter(active_index == -1)
    for (index,) in (
        requests.filter(active_index >= 0).select(active_index).distinct().collect()
    ):
        yield versions[index], requests.filter(active_index == index)


def _explode_networks(networks: Sequence[int]) -> Column:
    return F.explode(F.lit(list(networks)).cast("array<long>")).alias("networkId")


def _union_with_schema(dfs: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Align ``dfs`` to ``schema`` and union them, filling missing columns with nulls."""
    return reduce(DataFrame.union, (df.to(schema) for df in dfs))
