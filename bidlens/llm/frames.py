"""Shared DataFrame utilities for the corpus operators. All of them run inside the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Names of the columns returned by `row_key`.
KEY_COLUMNS = ["_id", "_tag"]

# Callers of `with_prefix_sum` split each group into up to 2 ** RANGE_BITS range buckets.
RANGE_BITS = 12

_MAX_HOT_KEYS = 1000
_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Convert nulls in a text column to empty strings and replace invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key(
    id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> list[Column]:
    """Return two non-null columns that identify and order rows, even with null or duplicate ids.

    Only rows with the same id and the same content share a key.
    """
    values = [F.col(name).cast("string") for name in content_columns]
    null_flags = [F.isnull(name) for name in (id_column, *content_columns)]
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID)).alias("_id"),
        F.xxhash64(*null_flags, *values).alias("_tag"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `row_key`, ``doc_id`` and non-null ``text`` of each document."""
    return docs.select(
        *row_key(), F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def select_keyed_rows(
    docs: DataFrame, content_columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Select the `row_key` and nest all input columns in ``_row`` to avoid name collisions."""
    return docs.select(*row_key("doc_id", content_columns), F.struct("*").alias("_row"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def stage(
    df: DataFrame, materializer: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materializer(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_skewed_groups(
    df: DataFrame,
    group_stats: DataFrame,
    keys: list[str],
    count_column: str,
    salt_columns: Sequence[str],
) -> DataFrame:
    """Left-join ``df`` to per-group statistics, spreading each hot key across tasks.

    ``group_stats`` has one narrow row per key, with the group's row count in ``count_column``. The
    statistics of the 1,000 largest groups are broadcast, and those groups' rows are salted by
    ``salt_columns``. Any other group holds less than 0.1% of the rows.
    """
    stats = F.struct(*(name for name in group_stats.columns if name not in keys))
    hot_stats = (
        group_stats.orderBy(F.desc(count_column))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, stats.alias("_hot"))
    )
    salt = F.when(F.isnull("_hot"), 0).otherwise(F.xxhash64(*salt_columns).bitwiseOR(1))
    # A literal zero could be optimised out of the join keys.
    cold_stats = group_stats.select(
        *keys, F.least(count_column, F.lit(0)).alias("_salt"), stats.alias("_cold")
    )
    salted = df.join(F.broadcast(hot_stats), keys, "left").withColumn("_salt", salt)
    joined = salted.join(cold_stats, [*keys, "_salt"], "left")
    enriched = joined.withColumn("_facts", F.coalesce("_hot", "_cold"))
    return enriched.select(*df.columns, "_facts.*")


def join_salted(
    left: DataFrame, right: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Inner-join ``left`` to ``right``, which may be wide and have many rows per ``key``.

    A key with over 0.1% of the rows in ``left`` is salted by ``salt_columns`` into buckets of about
    that size, and its ``right`` rows are replicated to each bucket. Only these hot keys, of which
    there are fewer than 1,000, are broadcast.
    """
    left = stage(left)
    bucket_size = left.count() // _MAX_HOT_KEYS + 1
    bucket_counts = left.groupBy(key).agg(
        F.ceil(F.count("*") / bucket_size).alias("_pieces")
    )
    hot_keys = F.broadcast(stage(bucket_counts.filter("_pieces > 1")))
    n_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_pieces")

    salted_left = with_salt(left, F.pmod(F.xxhash64(*salt_columns), n_salts))
    replicated_right = with_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_left.join(replicated_right.hint("merge"), [key, "_salt"]).drop(
        "_salt"
    )


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    group_by: list[str],
    range_bucket: Column,
    order_by: list[str],
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the sum of ``value`` over the preceding rows in each group.

    ``range_bucket`` must be non-decreasing in ``order_by`` and have bounded cardinality. Each
    bucket of a group is summed separately, so a skewed group is spread across many tasks.
    """
    bucket_keys = [*group_by, "_range"]
    bucketed = df.withColumn("_range", range_bucket)
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value).alias("_total"))
    partition_by = group_by or [F.isnull("_total")]
    offsets = totals.select(
        *bucket_keys,
        _exclusive_prefix_sum(F.col("_total"), partition_by, ["_range"]).alias("_start")
    )
    prefix_sum = F.col("_start") + _exclusive_prefix_sum(value, bucket_keys, order_by)
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn(output_column, prefix_sum)
        .drop("_range", "_start")
    )


def _exclusive_prefix_sum(
    value: Column, partition_by: Sequence[Column | str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
