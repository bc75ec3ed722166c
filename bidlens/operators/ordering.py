"""Exact ranks and quantiles within groups of any size.

A window partitioned by group would sort each group in a single task. Instead, rows are
range-partitioned and sorted, so a group may span partitions. A row's rank is its position within
its range plus the number of rows from the same group in preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.operators.joins import BROADCAST_ROWS, join_null_safe
from bidlens.sources.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_HASH_RANGE_BITS = 8

# Number of consecutive rows shuffled as one run. A power of two, so no run spans partitions.
_RUN_ROWS = 128


def number_rows(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    groups: int,
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each group, ordered by ``order_by``.

    ``groups`` is the maximum cardinality of ``group_col``.
    """
    ranged_df = _range_partition_and_sort(df, [group_col, *order_by])
    segments = ranged_df.groupBy(group_col, "_range").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first_serial")
    )
    offset = _exclusive_cumulative_sum("_rows", [group_col], "_range") - F.col(
        "_first_serial"
    )
    # Each range boundary splits at most one group, so the group count approximates the segment count.
    return _apply_range_offsets(
        ranged_df, segments.withColumn("_shift", offset), group_col, output_col, groups
    )


def number_rows_by_hash(
    df: DataFrame,
    group_col: str,
    hash_cols: Sequence[str],
    output_col: str,
    groups: int,
) -> DataFrame:
    """Assign row numbers like `number_rows`, ordered by hash columns.

    Hashes are uniformly distributed, so their leading bits give balanced ranges without sampling.
    Only the hash keys are sorted. The full rows are materialized and joined to their row numbers in
    runs of consecutive rows, which compress far better than randomly ordered rows.
    """
    materialized_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
    )
    keys_df = materialized_df.select("_row", group_col, *hash_cols)
    ranged_df = keys_df.withColumn(
        "_range", F.shiftright(hash_cols[0], 64 - _HASH_RANGE_BITS)
    )
    segments = ranged_df.groupBy(group_col, "_range").agg(F.count("*").alias("_rows"))
    offsets = segments.withColumn(
        "_shift", _exclusive_cumulative_sum("_rows", [group_col], "_range") - 1
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, "_range").orderBy(*hash_cols)
    )
    ranked_df = ranged_df.withColumn("_serial", local_rank)
    numbered_df = _apply_range_offsets(
        ranked_df, offsets, group_col, "_number", groups * 2**_HASH_RANGE_BITS
    )

    run_id = F.expr(f"_row div {_RUN_ROWS} AS _run")
    ordered_numbers = F.sort_array(F.collect_list(F.struct("_row", "_number")))[
        "_number"
    ]
    runs = (
        numbered_df.select("_row", "_number", run_id)
        .repartition("_run")
        .groupBy("_run")
    )
    numbers_by_run = runs.agg(ordered_numbers.alias("_numbers")).hint("shuffle_hash")
    row_number = F.expr(f"_numbers[int(_row % {_RUN_ROWS})]")
    joined_df = materialized_df.select("*", run_id).join(numbers_by_run, "_run")
    return joined_df.withColumn(output_col, row_number).drop("_row", "_run", "_numbers")


def exact_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the named quantiles of a column's non-null values, grouped by the ``by`` columns.

    Quantile q is at position q * (n - 1) of the n sorted values, with linear interpolation. Spark's
    ``percentile`` gives the same result, but holds a group's distinct values in a single task.
    """
    values = df.select(*by, F.col(column).cast("double").alias("_value"))
    counts = values.filter("_value IS NOT NULL").groupBy(*by, "_value").count()
    ranged_df = _range_partition_and_sort(counts, [*by, "_value"])

    segment_keys = [*by, "_range"]
    group_keys = list(by) or [F.col("_range").isNull()]
    segments = ranged_df.groupBy(*segment_keys).agg(F.sum("count").alias("_rows"))
    offsets = segments.select(
        *segment_keys,
        _exclusive_cumulative_sum("_rows", group_keys, "_range").alias("_start"),
        F.sum("_rows").over(Window.partitionBy(*group_keys)).alias("_total"),
    )
    first_position = F.col("_start") + _exclusive_cumulative_sum(
        "count", segment_keys, "_value"
    )
    ranked_df = join_null_safe(ranged_df, offsets, segment_keys).withColumn(
        "_first", first_position
    )
    return ranked_df.groupBy(*by).agg(
        *(_interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_range`` and a counter ``_serial``.

    ``_serial`` is consecutive within each partition. Range boundaries are sampled, so the result is
    materialized before downstream use.
    """
    ranged_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(ranged_df.withColumns(position_cols))


def _apply_range_offsets(
    ranged_df: DataFrame,
    segments: DataFrame,
    group_col: str,
    output_col: str,
    num_segments: int,
) -> DataFrame:
    """Add each segment's ``_shift`` to its rows' ``_serial``. A segment is a (group, range) pair."""
    offsets = segments.select(group_col, "_range", "_shift")
    if num_segments <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined_df = join_null_safe(ranged_df, offsets, [group_col, "_range"])
    return joined_df.withColumn(output_col, F.expr("_serial + _shift")).drop(
        "_range", "_serial", "_shift"
    )


def _exclusive_cumulative_sum(
    column: str, group_keys: Sequence[Column | str], order_by: str
) -> Column:
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _interpolate_quantile(quantile: float) -> Column:
    """Build an aggregate that interpolates a quantile using each value's ``_first`` position."""
    position = f"{float(quantile)}D * (_total - 1)"
    lower = f"max(_value) FILTER (WHERE _first <= floor({position}))"
    upper = f"max(_value) FILTER (WHERE _first <= ceil({position}))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")
