"""Benchmark decontamination by greedy string tiling, which also detects reordered passages.

A *seed* is an n-gram of ``min_match`` words. Every tile consists of seeds shared by a document and
a benchmark item, so joining on seeds gives an upper bound on each pair's coverage. Only pairs whose
bound reaches the threshold are tiled, and this prefilter has no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.frames import (
    KEY_COLUMNS,
    join_skewed_groups,
    join_salted,
    select_keyed_rows,
    select_keyed_texts,
    stage,
    sanitize_text,
)
from bidlens.llm.tasks import Rows, map_rows
from bidlens.llm.tiling import Tokens, greedy_string_tiling
from bidlens.operators.joins import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    prefilter_stored_rows,
    bloom_filter_by_key,
)
from bidlens.sources.workspace import stage_scope

# Maximum number of seeds to broadcast (about 64 MB). Larger benchmarks use salted shuffle joins.
BROADCAST_SEEDS = 1_000_000

_COMMON_SEED_THRESHOLD = 16
_ITEMS_PER_BATCH = 256
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Flag documents as ``contaminated`` if their tiles cover ``min_coverage`` of a benchmark item.

    ``benchmark`` has the columns ``item_id`` and ``text``. Case and punctuation are ignored. Items
    are deduplicated by text, keeping the smallest ID. Items with null text or fewer than
    ``min_match`` words never match.

    Returns one row per document. ``n_items`` counts the items that reach the threshold.
    ``item_id``, ``coverage`` and ``tiles`` (zero-based word offsets) describe the best match, with
    ties broken by smallest ID. For a clean document they are null, 0 and empty.
    """
    matches = _find_contaminated_pairs(docs, benchmark, min_match, min_coverage)
    sort_key = F.struct(-F.col("coverage"), F.isnull("item_id"), "item_id", "tiles")
    best_match = F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key).alias(
        "best"
    )
    match_summary = matches.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_items"), best_match
    )
    joined = (
        select_keyed_texts(docs).drop("text").join(match_summary, KEY_COLUMNS, "left")
    )
    return joined.select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.tiles", F.array()).alias("tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that `find_contamination` does not flag, unchanged."""
    matches = _find_contaminated_pairs(docs, benchmark, min_match, min_coverage)
    keys = (
        F.broadcast(matches[KEY_COLUMNS])
        if matches.count() <= BROADCAST_ROWS
        else matches[KEY_COLUMNS]
    )
    return select_keyed_rows(docs).join(keys, KEY_COLUMNS, "left_anti").select("_row.*")


def _find_contaminated_pairs(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the (document, item) pairs whose tile coverage is at least ``min_coverage``."""

    def tile_candidates(rows: Rows) -> Rows:
        for *key, text, items in rows:
            doc_tokens = Tokens(text)
            for item in items:
                item_tokens = Tokens(item["text"])
                tiles = greedy_string_tiling(item_tokens, doc_tokens, min_match)
                coverage = sum(length for *_, length in tiles) / len(item_tokens.words)
                if coverage >= min_coverage:
                    yield *key, item["item_id"], coverage, tiles

    texts = select_keyed_texts(docs).drop("doc_id")
    with stage_scope() as retain:
        items, seeds = _index_items(benchmark, min_match, min_coverage)
        pairs = _find_shared_seeds(texts, items, seeds, min_match)
        candidate_pairs = pairs.filter(
            _seed_coverage(F.concat("starts", "stock"), min_match) >= min_coverage
        )
        # Group items into bounded batches so a document's text is sent per batch, not per item.
        row_number = F.row_number().over(
            Window.partitionBy(*KEY_COLUMNS).orderBy("item")
        )
        grouped = candidate_pairs.withColumn(
            "lot", F.floor(row_number / _ITEMS_PER_BATCH)
        ).groupBy(*KEY_COLUMNS, "lot")
        batches = stage(
            grouped.agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
        )
        # Few documents are candidates, so a size-bounded prefilter avoids shuffling the rest.
        candidate_docs = prefilter_stored_rows(
            texts, batches, batches.count(), KEY_COLUMNS
        ).dropDuplicates(KEY_COLUMNS)
        tiling_input = candidate_docs.join(batches, KEY_COLUMNS).select(
            *KEY_COLUMNS, "text", "items"
        )
        schema = (
            f"_id long, _tag long, item_id long, coverage double, tiles {_TILES_SCHEMA}"
        )
        return stage(map_rows(tiling_input, tile_candidates, schema), retain)


def _index_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated items and a lookup index of each ``seed`` and its ``start`` offset.

    A phrase common to many items would pair all of them with every document that contains it.
    If an item's common seeds can't reach the threshold on their own, they are left out of the
    index. Their offsets are stored in the item's ``stock`` column and assumed to match.
    """

    def compute_seeds(rows: Rows) -> Rows:
        for text, item_id in rows:
            tokens = Tokens(text)
            yield text, item_id, len(tokens.words), tokens.hashes(min_match)

    deduplicated = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    with_seeds = map_rows(
        deduplicated,
        compute_seeds,
        "text string, item_id long, n_words int, seeds array<long>",
    )
    items = stage(with_seeds.withColumn("item", F.monotonically_increasing_id()))
    seeds = items.select(
        "item", "n_words", F.posexplode("seeds").alias("start", "seed")
    )
    seeds_with_counts = join_skewed_groups(
        seeds, seeds.groupBy("seed").count(), ["seed"], "count", ["item"]
    )

    common_starts = F.collect_list(
        F.when(F.col("count") > _COMMON_SEED_THRESHOLD, F.col("start"))
    )
    skipped_starts = F.when(
        _seed_coverage(common_starts, min_match) < min_coverage, common_starts
    ).otherwise(F.array())
    skipped_by_item = (
        seeds_with_counts.groupBy("item", "n_words")
        .agg(skipped_starts.alias("stock"))
        .drop("n_words")
    )
    items = stage(items.join(skipped_by_item, "item"))
    indexed_seeds = F.filter(
        F.transform(
            "seeds",
            lambda seed, start: F.struct(seed.alias("seed"), start.alias("start")),
        ),
        lambda entry: ~F.array_contains("stock", entry["start"]),
    )
    return items.drop("seeds"), items.select("item", F.inline(indexed_seeds))


def _find_shared_seeds(
    texts: DataFrame, items: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Pair each document key with the ``items`` it shares seeds with, and those seeds' ``starts``.

    If the benchmark is too large to broadcast, only corpus seeds that pass a Bloom filter are
    shuffled. Both joins are then salted to handle skew, since a single phrase or leaked item may
    appear in a third of all documents.
    """

    def compute_seeds(rows: Rows) -> Rows:
        return ((*key, Tokens(text).hashes(min_match)) for *key, text in rows)

    def collect_starts(matches: DataFrame) -> DataFrame:
        return matches.groupBy(*KEY_COLUMNS, "item").agg(
            F.collect_set("start").alias("starts")
        )

    with_seeds = map_rows(
        texts, compute_seeds, "_id long, _tag long, seeds array<long>"
    )
    doc_seeds = with_seeds.select(*KEY_COLUMNS, F.explode("seeds").alias("seed"))
    item_bytes = (
        items.selectExpr("sum(64 + octet_length(text) + 4 * size(stock))").first()[0]
        or 0
    )
    if item_bytes <= BROADCAST_BYTES and item_seeds.count() <= BROADCAST_SEEDS:
        return collect_starts(doc_seeds.join(F.broadcast(item_seeds), "seed")).join(
            F.broadcast(items), "item"
        )
    matches = join_salted(
        bloom_filter_by_key(doc_seeds, item_seeds, ["seed"]).distinct(),
        item_seeds,
        "seed",
        KEY_COLUMNS,
    )
    return join_salted(collect_starts(matches), items, "item", KEY_COLUMNS)


def _seed_coverage(starts: Column, min_match: int) -> Column:
    """Return the fraction of an item's ``n_words`` covered by the seeds at ``starts``."""
    positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + (min_match - 1)))
    )
    return F.size(F.array_distinct(positions)) / F.col("n_words")
