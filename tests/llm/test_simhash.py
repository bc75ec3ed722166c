"""Tests for SimHash, BK-trees and connected components against an all-pairs reference."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest
from xxhash import xxh64_intdigest

from bidlens.llm import simhash
from bidlens.llm.bk_tree import BKTree
from bidlens.llm.components import connected_components
from bidlens.llm.queries import simhash_groups
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import documents, random_text, read_table_rows, table


def reference_simhash(text):
    words = text.encode().lower().split()
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_radius(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_connected_components(edges):
    components = {}
    for left, right in edges:
        if right not in components.get(left, ()):
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def clustered_fingerprints():
    rng, fingerprints = Random(3), set()
    for center in (0, -1, rng.getrandbits(63)):
        for _ in range(200):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))
            )
            fingerprints.add(((center ^ flip_mask) + 2**63) % 2**64 - 2**63)
    return sorted(fingerprints)


def test_simhash_groups_match_all_pairs_reference(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    fingerprints = [(doc_id, reference_simhash(text or "")) for doc_id, text in rows]
    roots = reference_connected_components(
        pairs_within_hamming_radius({value for _, value in fingerprints}, 2)
    )

    def component_id(value):
        members = {
            n
            for n, other in fingerprints
            if roots.get(other, other) == roots.get(value, value)
        }
        return min(members - {None}, default=None)

    expected = [
        (doc_id, f"{value:016x}", component_id(value)) for doc_id, value in fingerprints
    ]
    assert_same_rows(simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_reconstructed_bk_tree_finds_exact_neighbors_within_radius(radius):
    original = BKTree.of(fingerprints := clustered_fingerprints())
    tree = BKTree(original.values, original.parents, original.distances)
    pairs = [(a, b) for a in fingerprints for b in tree.within(a, radius) if a < b]
    assert sorted(pairs) == pairs_within_hamming_radius(fingerprints, radius)


@pytest.mark.parametrize(
    ("radius", "bound"), [(2, 10**6), (3, 0)], ids=["broadcast", "shuffled"]
)
def test_oversized_buckets_preserve_connectivity(spark, monkeypatch, radius, bound):
    monkeypatch.setattr(simhash, "BROADCAST_NODES", bound)
    fingerprints = clustered_fingerprints()
    edges_df = simhash.build_fingerprint_edges(
        table(spark, zip(fingerprints), "fingerprint long"), radius, 8
    )
    assert reference_connected_components(
        collect_rows(edges_df)
    ) == reference_connected_components(
        pairs_within_hamming_radius(fingerprints, radius)
    )


def test_dense_cluster_splits_into_bounded_buckets_without_losing_pairs(spark):
    # The values differ in only nine bits, including the sign bit, all in the same block.
    weights = [*(1 << bit for bit in range(31, 63, 4)), -(2**63)]
    fingerprints = [
        sum(w for i, w in enumerate(weights) if n >> i & 1) for n in range(2**9)
    ]
    buckets_df = simhash.find_candidate_buckets(
        table(spark, zip(fingerprints), "fingerprint long"), 2, 16
    )
    buckets = defaultdict(set)
    for value, *bucket_key in collect_rows(
        buckets_df.select("fingerprint", "mask", "bits", "count")
    ):
        buckets[tuple(bucket_key)].add(value)
    assert all(len(members) == count <= 16 for (*_, count), members in buckets.items())
    candidate_pairs = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    assert candidate_pairs >= set(pairs_within_hamming_radius(sorted(fingerprints), 2))


def test_connected_components_on_random_path_and_star_graphs(spark):
    edges = [
        *pairwise(Random(1).sample(range(-40, 40), 80)),
        *((999, n) for n in range(100, 400)),
    ]
    edges_df = table(spark, [*edges, (7000, 7000)], "a long, b long").select("a", "b")
    assert_same_rows(
        connected_components(edges_df), reference_connected_components(edges).items()
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 3000)
    rows = [(5, text), (5, text), (9, f"{text} more"), (None, text), (7, ""), (8, None)]
    docs_df = documents(spark, [*rows, (None, random_text(2)), (5, random_text(3))])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, text), (7, ""), (None, random_text(2)), (5, random_text(3))]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
