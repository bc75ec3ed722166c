"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single value. The
64 bits are then split into ``radius + 2`` blocks. Fingerprints within Hamming distance ``radius``
match on at least two blocks, so they share the bucket for some pair of blocks. Oversized buckets
are split again in the same way, on the bits that vary among their members, until each fits in a few
shards of bounded size. Each shard is indexed as a BK-tree, and each tree is joined to the shards of
its bucket, which probe it. This bounds the work per fingerprint, regardless of how many
near-duplicates it has.
"""

from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bidlens.llm.bk_tree import BKTree
from bidlens.llm.components import connected_components, spanning_edges
from bidlens.llm.frames import (
    KEY_COLUMNS,
    join_skewed_groups,
    select_keyed_rows,
    select_keyed_texts,
    stage,
)
from bidlens.llm.tasks import Rows, map_rows
from bidlens.sources.workspace import stage_scope

HASH_SEED = 42

# Broadcast threshold in total tree nodes (at most about 20 MB). Above it, a shuffle join is used.
BROADCAST_NODES = 250_000

_BUCKET_KEY = ["mask", "bits"]
_BUCKET_SHARDS = 4
_SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles. Only A-Z
    are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle,
    and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = zip(
        *(islice(words, offset, None) for offset in range(width)), strict=False
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = len(words) - width + 1
    for _ in range(0, shingle_count, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Texts with no
    words have fingerprint zero and are matched like any other. Returns one row per input row. Rows
    with a null id are matched too, and ``component_id`` is null only if all ids in the group are.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, radius)
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`."""
    groups = _assign_duplicate_groups(docs, shingle_words, radius)
    canonical_keys = groups.filter("_id = first._id AND _tag = first._tag").select(
        *KEY_COLUMNS
    )
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(*KEY_COLUMNS)
    )
    ranked = (
        select_keyed_rows(docs)
        .join(canonical_keys, KEY_COLUMNS, "left_semi")
        .withColumn("copy", row_number)
    )
    return ranked.filter("copy = 1").select("_row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 2048
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``radius``.
    """
    trees = stage(_build_shard_trees(fingerprints, radius, shard_size))
    probes = trees.select(
        *_BUCKET_KEY, F.col("shard").alias("prober"), F.col("values").alias("probes")
    )
    node_count = trees.agg(F.sum(F.size("values"))).first()[0] or 0
    hinted_trees = (
        F.broadcast(trees) if node_count <= BROADCAST_NODES else trees.hint("merge")
    )
    exploded_probes = probes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), "prober"))
    )
    shard_pairs = exploded_probes.repartition(*_BUCKET_KEY, "shard").join(
        hinted_trees, [*_BUCKET_KEY, "shard"]
    )

    def probe_trees(rows: Rows) -> Rows:
        for probes, *tree_arrays in rows:
            tree = BKTree(*tree_arrays)
            yield from spanning_edges(
                (probe, match)
                for probe in probes
                for match in tree.within(probe, radius)
            )

    probe_input = shard_pairs.select("probes", "values", "parents", "distances")
    return map_rows(probe_input, probe_trees, "fingerprint long, neighbour long")


def find_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_size: int
) -> DataFrame:
    """Return each ``fingerprint`` with the ``mask``, ``bits`` and ``count`` of its non-singleton buckets.

    A bucket holds all values where ``fingerprint & mask`` equals ``bits``. Any two values within
    ``radius`` share a bucket. No bucket exceeds ``max_size`` unless all its members are within
    ``radius`` of each other. A bucket produced by several splits may be listed more than once.
    """
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    needs_split = (F.col("count") > max_size) & (F.bit_count("varying") > radius)
    refined_masks = F.when(needs_split, _refine_masks(F.col("varying"), radius)).alias(
        "finer"
    )

    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(_bucket_masks(radius))).alias("mask")
    )
    results = []
    while True:
        members = masked.withColumn("bits", F.expr("fingerprint & mask"))
        bucket_stats = members.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("count"), varying_bits
        )
        buckets = stage(
            bucket_stats.filter("count > 1").select(
                *_BUCKET_KEY, "count", refined_masks
            )
        )
        candidates = join_skewed_groups(
            members, buckets, _BUCKET_KEY, "count", ["fingerprint"]
        ).filter("count > 1")
        results.append(candidates.filter(F.isnull("finer")).drop("finer"))
        if buckets.filter(F.isnotnull("finer")).isEmpty():
            return reduce(DataFrame.union, results)
        masked = stage(
            candidates.select(
                "fingerprint", F.explode("finer").alias("mask")
            ).distinct()
        )


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Build a BK-tree for each shard of every bucket with more than one fingerprint."""
    candidates = find_candidate_buckets(
        fingerprints, radius, _BUCKET_SHARDS * shard_size
    )
    shard = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("count") / shard_size)).cast(
        "int"
    )
    shards = candidates.groupBy(*_BUCKET_KEY, shard.alias("shard")).agg(
        F.collect_set("fingerprint")
    )

    def build_trees(rows: Rows) -> Rows:
        for *shard_key, shard_fingerprints in rows:
            tree = BKTree.of(shard_fingerprints)
            yield *shard_key, tree.values, tree.parents, tree.distances

    tree_schema = "values array<long>, parents array<int>, distances array<tinyint>"
    return map_rows(
        shards, build_trees, f"mask long, bits long, shard int, {tree_schema}"
    )


def _bucket_masks(radius: int) -> np.ndarray:
    """Return the bitmask for each pair of blocks as a signed 64-bit integer."""
    block_count = radius + 2
    blocks = [
        sum(1 << bit for bit in range(offset, 64, block_count))
        for offset in range(block_count)
    ]
    return np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(
        np.int64
    )


def _refine_masks(varying_bits: Column, radius: int) -> Column:
    """Return ``radius + 1`` masks, each covering a bucket's constant bits and one block of its varying bits.

    Near-duplicates differ in at most ``radius`` blocks, so they match under at least one mask.
    """
    single_bits = F.expr("transform(sequence(0, 63), place -> 1L << place)")
    bits = F.filter(single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(block_index: int) -> Column:
        block = F.filter(bits, lambda _, index: index % (radius + 1) == block_index)
        return F.aggregate(
            block, F.bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(radius + 1)))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each document's key and fingerprint, with its group's canonical document as ``first``."""

    def compute_fingerprints(rows: Rows) -> Rows:
        return ((*ids, simhash(text, shingle_words)) for *ids, text in rows)

    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    schema = "_id long, _tag long, doc_id long, fingerprint long"
    with stage_scope() as keep:
        hashed_docs = stage(map_rows(texts, compute_fingerprints, schema))
        first_doc = F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
        fingerprints = stage(
            hashed_docs.groupBy("fingerprint").agg(
                first_doc, F.count("*").alias("copies")
            )
        )
        roots = connected_components(
            build_fingerprint_edges(fingerprints, radius)
        ).toDF("fingerprint", "root")
        with_roots = fingerprints.join(roots, "fingerprint", "left")
        with_roots = stage(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        groups = with_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.count("*").alias("n")
        )
        labels = stage(
            join_skewed_groups(
                with_roots.drop("first"), groups, ["root"], "n", ["fingerprint"]
            )
        )
        labels = labels.select("fingerprint", "first", "copies")
        return stage(
            join_skewed_groups(
                hashed_docs, labels, ["fingerprint"], "copies", KEY_COLUMNS
            ),
            keep,
        )
