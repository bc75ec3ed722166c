"""Skew-resistant joins that broadcast only data known to be small."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.functions.columns import all_of, quoted
from bidlens.schema import TEXT, struct_of
from bidlens.sources.files import small_table
from bidlens.sources.workspace import checkpoint

# Limits on what any job collects or broadcasts: in bytes for dictionaries and models, and in
# rows for tables with a few fixed-width columns.
BROADCAST_BYTES = 64 * 2**20
BROADCAST_ROWS = 2_000_000

# A label outside a column's 1,000 most frequent accounts for at most 0.1% of the rows.
MAX_HOT_LABELS = 1000

STREAM_SALT_BUCKETS = 16

# A hot label combination gets one extra salt bucket per this many rows.
_ROWS_PER_SALT = 1000

# Maximum incoming rows to put directly in a broadcast Bloom filter, at one 64-bit word per row.
BLOOM_FILTER_ROW_THRESHOLD = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or anti join, keeping the key columns of ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fill_missing_features(
    stats: DataFrame, features: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing ``feature``, filling nulls in the ``zero`` columns with 0."""
    all_features = small_table(
        stats.sparkSession, zip(features), struct_of(feature=TEXT)
    )
    return all_features.join(F.broadcast(stats), "feature", "left").fillna(
        0, list(zero)
    )


def prefilter_stored_rows(
    stored: DataFrame,
    incoming: DataFrame,
    incoming_count: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Keep the ``stored`` rows that may match ``incoming`` on ``keys`` (default: all columns).

    Like `bloom_filter_by_key`, but for an incoming side of any size. A filter built from many rows
    would be expensive to collect and broadcast, so the executors first reduce a large incoming
    side to the hashes present on both sides.
    """
    row_hash = F.xxhash64(*(keys or stored.columns)).alias("_hash")
    filter_hashes = incoming.select(row_hash)
    hashed_rows = stored.select("*", row_hash)
    if incoming_count > BLOOM_FILTER_ROW_THRESHOLD:
        stored_hashes = hashed_rows.select("_hash").distinct().hint("shuffle_hash")
        filter_hashes = filter_hashes.distinct().join(
            stored_hashes, "_hash", "left_semi"
        )
    return _apply_bloom_filter(hashed_rows, filter_hashes)


def bloom_filter_by_key(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` that match ``lookup`` on ``keys``, possibly with false positives.

    Rows are filtered during the scan, so the discarded ones are never shuffled. The Bloom filter
    is stored as a table of at most `BROADCAST_ROWS` 64-bit words. With ten million lookup keys,
    the false positive rate is about 1%.
    """
    key_hash = F.xxhash64(*keys).alias("_hash")
    return _apply_bloom_filter(rows.select("*", key_hash), lookup.select(key_hash))


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those guaranteed to be unique on ``keys`` and possible duplicates.

    Only key hashes are shuffled. Duplicate hashes form a Bloom filter, whose false positives just
    add a few rows to the second result. ``rows`` is read three times, once for the keys alone.
    """
    hashed_rows = rows.select("*", F.xxhash64(*keys).alias("_hash"))
    duplicates = hashed_rows.groupBy("_hash").count().filter("count > 1")
    return _apply_bloom_filter(
        hashed_rows, duplicates, "left_anti"
    ), _apply_bloom_filter(hashed_rows, duplicates)


def _apply_bloom_filter(
    hashed_rows: DataFrame, hashes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    # The high bits of a hash select a word, and the low bits select three bits within that word.
    word_index = f"(_hash >>> 18) % {BROADCAST_ROWS}"
    mask = " | ".join(f"(1L << int((_hash >>> {shift}) & 63))" for shift in (0, 6, 12))
    words = hashes.groupBy(F.expr(f"{word_index} AS _place")).agg(
        F.expr(f"bit_or({mask}) AS _word")
    )
    might_contain = F.expr(f"_place = {word_index} AND (({mask}) & ~_word) = 0")
    return hashed_rows.join(F.broadcast(words), might_contain, how).drop("_hash")


def select_features_within_budget(sizes: Mapping[str, int], budget: int) -> list[str]:
    """Select features, smallest first, while their total size fits within ``budget``."""
    selected = []
    for feature in sorted(sizes, key=lambda name: (sizes[name], name)):
        budget -= sizes[feature]
        if budget >= 0:
            selected.append(feature)
    return selected


def join_large_dictionaries(
    rows: DataFrame, dictionaries: Mapping[str, DataFrame], suffix: str
) -> DataFrame:
    """Look up column values in dictionaries that are too large to broadcast.

    Each dictionary has a unique string ``label`` and a ``value``. The value for column ``c`` is
    added as ``c + suffix``, or null if there is no match. Entries for the column's most frequent
    labels are broadcast, so a hot key, such as a placeholder device id on a third of all rows,
    never lands in a single task. All other labels use a shuffle hash join, which avoids a sort.
    The strategy is always hinted, because Spark's size estimate doesn't account for values
    computed from a small file.

    A stream's labels can't be counted in advance, so all of them are salted instead, at the cost
    of `STREAM_SALT_BUCKETS` copies of the dictionary. Calling this per micro-batch is cheaper.
    """
    # The hash varies across tasks but is stable on retry. Rows that need no cold entry use it as a
    # non-matching join key. Batch inputs hash only the label columns, to preserve column pruning.
    hash_cols = rows.columns if rows.isStreaming else dictionaries
    salt_hash = f"xxhash64(spark_partition_id(), {', '.join(map(quoted, hash_cols))})"
    num_salts = STREAM_SALT_BUCKETS if rows.isStreaming else 1
    joined = rows
    for column, dictionary in dictionaries.items():
        label = F.col(column).cast("string")
        replicated = dictionary.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
        )
        cold_entries = replicated.selectExpr(
            "concat(salt, '=', label) AS _key", "value AS _cold_value"
        )
        salted_label = F.concat(
            F.expr(f"concat(pmod({salt_hash}, {num_salts}), '=')"), label
        )
        cold_key = F.when(F.col("_hot_label").isNull(), salted_label)
        joined = (
            joined.join(
                _hot_entries(rows, label, dictionary),
                label == F.col("_hot_label"),
                "left",
            )
            .withColumn("_key", F.coalesce(cold_key, F.expr(f"string({salt_hash})")))
            .join(cold_entries.hint("shuffle_hash"), "_key", "left")
            .withColumn(column + suffix, F.coalesce("_hot_value", "_cold_value"))
            .drop("_key", "_hot_label", "_hot_value", "_cold_value")
        )
    return joined


def join_by_combination(
    rows: DataFrame, dictionaries: Mapping[str, DataFrame], suffix: str
) -> DataFrame:
    """Like `join_large_dictionaries`, but shuffle the rows only once, before adding any values.

    Each distinct label combination is looked up once, and the rows are joined to the result. The
    most frequent combinations are salted. ``rows`` is read twice, the first time eagerly.
    """
    if rows.isStreaming or not dictionaries:
        return join_large_dictionaries(rows, dictionaries, suffix)
    labels = {name: F.col(name).cast("string") for name in dictionaries}
    join_key = F.array(*labels.values())
    value_cols = [name + suffix for name in labels]
    key_counts = checkpoint(
        rows.withColumns(labels).groupBy(*labels).agg(F.expr("count(*) _rows"))
    )
    most_frequent = key_counts.orderBy(F.desc("_rows"), *labels).limit(MAX_HOT_LABELS)
    hot_keys = most_frequent.select(
        join_key.alias("_hot"), F.col("_rows").alias("_hot_rows")
    )
    num_salts = F.expr(f"1 + coalesce(_hot_rows, 0) div {_ROWS_PER_SALT}")

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_counts = df.join(F.broadcast(hot_keys), join_key == F.col("_hot"), "left")
        return with_counts.select("*", salt).drop(*hot_keys.columns)

    lookup = join_large_dictionaries(key_counts, dictionaries, suffix)
    replicated = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_copy")
    )
    entries = replicated.select(join_key.alias("_labels"), "_copy", *value_cols).hint(
        "shuffle_hash"
    )
    salted = add_salt(rows, (F.spark_partition_id() % num_salts).alias("_salt"))
    condition = (join_key == F.col("_labels")) & (F.col("_salt") == F.col("_copy"))
    return (
        salted.drop(*value_cols)
        .join(entries, condition, "left")
        .drop("_labels", "_copy", "_salt")
    )


def _hot_entries(rows: DataFrame, label: Column, dictionary: DataFrame) -> DataFrame:
    """Return the most frequent labels in ``rows`` with their dictionary values, if any.

    If the dictionary has a ``frequency`` column, it is used instead of scanning the rows.
    """
    select_exprs = ("label AS _hot_label", "value AS _hot_value")
    if "frequency" in dictionary.columns:
        most_frequent = dictionary.orderBy(F.desc("frequency"), "label").limit(
            MAX_HOT_LABELS
        )
        return F.broadcast(most_frequent.selectExpr(*select_exprs))
    if rows.isStreaming:
        return dictionary.selectExpr(*select_exprs).filter(F.lit(False))
    counts = rows.groupBy(label.alias("label")).count()
    hot_labels = (
        counts.orderBy(F.desc("count"), "label").limit(MAX_HOT_LABELS).select("label")
    )
    matched = dictionary.join(F.broadcast(hot_labels), "label", "left_semi")
    return F.broadcast(
        hot_labels.join(F.broadcast(matched), "label", "left").selectExpr(*select_exprs)
    )
