"""Data preparation stages exposed as temporary views for ad hoc SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidlens.functions.columns import quoted, text_literal
from bidlens.operators.bids import (
    all_bids,
    explode_bids,
    labelled_bids,
    losing_bids,
    winning_bids,
)
from bidlens.operators.encoding import encode_bids
from bidlens.operators.requests import ad_requests, request_features
from bidlens.operators.vocabulary import Vocabulary
from bidlens.sources.workspace import materialize


def register_stage_views(events: DataFrame) -> list[str]:
    """Register a temp view per stage and return the names. The flattened bids are computed once."""
    bids = materialize(all_bids(events, rescan=True))
    stages = {
        "raw_events": events,
        "ad_requests": ad_requests(events),
        "request_features": request_features(events),
        "winning_bids": winning_bids(events),
        "explode_bids": explode_bids(events),
        "losing_bids": losing_bids(events),
        "all_bids": bids,
        "encode_bids": encode_bids(bids, Vocabulary.fit(bids)),
        "labelled_bids": labelled_bids(bids),
    }
    for name, df in stages.items():
        df.createOrReplaceTempView(name)
    return list(stages)


def count_stages(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    """Return the row count of each named view."""
    count_queries = (
        f"SELECT {text_literal(name)} AS stage, count(*) AS rowCount FROM {quoted(name)}"
        for name in views
    )
    return spark.sql(" UNION ALL ".join(count_queries))
