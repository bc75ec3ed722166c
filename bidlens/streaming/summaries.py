"""Streaming jobs that incrementally maintain small summary tables, handling arbitrarily late data.

Each micro-batch commits partial aggregates of its new rows under its batch name. The affected days
of the summary are then rebuilt from the partial aggregates, never from the detail rows. Every step
is idempotent, so retrying an interrupted batch does not double-count.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bidlens.functions.times import BID_MINUTE_SQL, EVENT_MINUTE_SQL
from bidlens.functions.values import sum_or_zero
from bidlens.models.scoring import Model, predict_price
from bidlens.operators.bids import auction_responses, filter_priced_bids
from bidlens.operators.networks import network_clock_hours
from bidlens.operators.revenue import request_outcomes
from bidlens.schema import DATE, DOUBLE, INT, LONG, NETWORK, PRICE, struct_of
from bidlens.sources.messages import accepted_events
from bidlens.sources.partitioned import PartitionedTable
from bidlens.sources.workspace import cached
from bidlens.streaming.control import start, start_batches

DAILY_REVENUE_SCHEMA = struct_of(
    eventDay=DATE,
    requests=LONG,
    wins=LONG,
    fillRate=DOUBLE,
    winBidSum=DOUBLE,
    meanWinBid=DOUBLE,
)

NETWORK_HOUR_SCHEMA = struct_of(
    actualNetworkId=LONG,
    eventDay=DATE,
    hour=INT,
    responses=LONG,
    bids=LONG,
    timeouts=LONG,
    noBids=LONG,
    meanPrice=DOUBLE,
    maxPrice=DOUBLE,
)

PREDICTION_ERROR_SCHEMA = struct_of(
    eventDay=DATE,
    actualNetworkId=LONG,
    pricedRows=LONG,
    mae=DOUBLE,
    mse=DOUBLE,
    meanError=DOUBLE,
)


def summary_table(
    spark: SparkSession, output_dir: str, schema: StructType
) -> PartitionedTable:
    """Return the summary table that a streaming job maintains under ``output_dir``."""
    return PartitionedTable(spark, f"{output_dir}/summary", schema, ("eventDay",))


def start_daily_revenue(
    messages: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily fill rate and winning bid metrics, deduplicating redelivered requests."""

    def compute_partials(auctions: DataFrame) -> DataFrame:
        return auctions.groupBy("eventDay").agg(
            F.count("*").alias("requests"),
            F.count_if("won").alias("wins"),
            F.count("winBid").alias("pricedWins"),
            sum_or_zero(F.col("winBid")).alias("winBidSum"),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("eventDay").agg(
            F.expr("sum(requests) AS requests"),
            F.expr("sum(wins) AS wins"),
            F.expr("sum(wins) / sum(requests) AS fillRate"),
            F.expr("sum(winBidSum) AS winBidSum"),
            F.expr("try_divide(sum(winBidSum), sum(pricedWins)) AS meanWinBid"),
        )

    outcomes = request_outcomes(accepted_events(messages))
    upsert = _make_dedup_batch_handler(
        output_dir, EVENT_MINUTE_SQL, compute_partials, merge_partials
    )
    return start_batches(outcomes, upsert, checkpoint_dir, interval)


def start_network_hours(
    events: DataFrame, output_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly metrics per network. Responses are not deduplicated.

    Spark's state store holds the running totals, one row per network and hour. Each batch appends
    its updated totals to the detail table, where a key's latest row has the most responses.
    """
    spark = events.sparkSession
    changelog = PartitionedTable(
        spark, f"{output_dir}/details", NETWORK_HOUR_SCHEMA, ("eventDay",)
    )

    def upsert(totals: DataFrame, _: int) -> None:
        with cached(totals):
            # Stateful streams don't coalesce small partitions, so each would write its own file.
            changelog.append(totals.repartition("eventDay"))
            history = changelog.read(changelog.extent(totals).partitions)
        grouped = history.groupBy(NETWORK, "eventDay", "hour")
        latest = grouped.agg(F.expr("max_by(struct(*), responses) AS newest")).select(
            "newest.*"
        )
        summary_table(spark, output_dir, NETWORK_HOUR_SCHEMA).replace_partitions(latest)

    writer = network_clock_hours(auction_responses(events)).writeStream.foreachBatch(
        upsert
    )
    return start(writer.outputMode("update"), checkpoint_dir, interval)


def start_prediction_error(
    messages: DataFrame,
    model: Model,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a price model's error metrics per day and network, deduplicating responses."""

    def compute_partials(bids: DataFrame) -> DataFrame:
        error = F.col("prediction") - F.col(PRICE)
        grouped = predict_price(model, bids, "prediction").groupBy("eventDay", NETWORK)
        return grouped.agg(
            F.count("*").alias("pricedRows"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
            F.sum(error).alias("signed"),
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy("eventDay", NETWORK).agg(
            F.expr("sum(pricedRows) AS pricedRows"),
            F.expr("sum(absolute) / sum(pricedRows) AS mae"),
            F.expr("sum(squared) / sum(pricedRows) AS mse"),
            F.expr("sum(signed) / sum(pricedRows) AS meanError"),
        )

    responses = filter_priced_bids(auction_responses(accepted_events(messages)))
    upsert = _make_dedup_batch_handler(
        output_dir, BID_MINUTE_SQL, compute_partials, merge_partials
    )
    return start_batches(responses, upsert, checkpoint_dir, interval)


def _make_dedup_batch_handler(
    output_dir: str,
    minute_sql: str,
    compute_partials: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, str], None]:
    """Build a batch handler that deduplicates rows across batches and updates the summary table."""

    def upsert(batch: DataFrame, batch_name: str) -> None:
        spark, by_day = batch.sparkSession, ("eventDay",)
        details = PartitionedTable(
            spark, f"{output_dir}/details", batch.schema, by_day, minute_sql
        )
        with cached(batch):
            stats = details.extent(batch)
            with cached(details.missing(batch, stats)) as new_rows:
                sums = compute_partials(new_rows)
                partials = PartitionedTable(
                    spark, f"{output_dir}/partials", sums.schema, by_day
                )
                # Commit the sums first: once the rows are stored, a retry drops them as duplicates.
                partials.append_once(sums, batch_name)
                details.append(new_rows)
        summary = merge_partials(partials.read(stats.partitions))
        summary_table(spark, output_dir, summary.schema).replace_partitions(summary)

    return upsert
