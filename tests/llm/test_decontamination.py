"""Tests for greedy string tiling and contamination search against brute-force references."""

from itertools import product
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.llm import decontamination
from bidlens.llm.decontamination import drop_contaminated, find_contamination
from bidlens.llm.queries import benchmark_leaks
from bidlens.llm.tiling import Tokens, greedy_string_tiling
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_table_rows,
    table,
)

COMMON_PHRASE = "which of the following is true"
ITEM = random_text(1, 24).replace(".", "").split()
ITEMS = [(n, f"{COMMON_PHRASE} {random_text(n, 14)}") for n in range(10, 40)]
ITEMS += [(1, " ".join(ITEM)), (2, f"{COMMON_PHRASE} here"), (3, "too short")]

WORDS = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def reference_tiles(item, text, min_match):
    item, text, tiles = Tokens(item).words, Tokens(text).words, []
    while item and text:
        offsets = product(range(len(item)), range(len(text)))
        neg_length, i, t = min(
            (-len(commonprefix([item[i:], text[t:]])), i, t) for i, t in offsets
        )
        if (length := -neg_length) < min_match:
            break
        item[i : i + length], text[t : t + length] = [b"<"] * length, [b">"] * length
        tiles.append((i, t, length))
    return tiles


@given(WORDS, WORDS, st.integers(1, 4))
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
def test_greedy_string_tiling_matches_reference(item, text, min_match):
    actual = greedy_string_tiling(Tokens(item), Tokens(text), min_match)
    assert actual == reference_tiles(item, text, min_match)


def test_tokenization_ignores_unicode_case_and_punctuation():
    words = [word.decode() for word in Tokens("“Straße”—ÉTÉ, x_1 你好").words]
    assert words == ["strasse", "été", "x", "1", "你", "好"]


@pytest.mark.parametrize("bound", [10**6, 0], ids=["broadcast", "shuffled"])
def test_find_contamination_matches_all_pairs_tiling(spark, monkeypatch, bound):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", bound)
    texts = [
        " ".join([*ITEM[16:], "filler", *ITEM[8:16], "filler", *ITEM[:8]]).upper(),
        ", ".join(ITEM[:12]),
        " ".join(ITEM[:11] * 3),
        " ".join(reversed(ITEM)),
        f"{random_text(10, 4)} and {COMMON_PHRASE} of {ITEMS[5][1]}",
        f"{COMMON_PHRASE} {random_text(99, 20)}",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        covered_words = {
            item_id: sum(tile[2] for tile in reference_tiles(item, text, 4))
            for item_id, item in ITEMS
        }
        neg_coverages = [
            (-covered_words[item_id] / len(item.split()), item_id)
            for item_id, item in ITEMS
        ]
        leaks = sorted(entry for entry in neg_coverages if entry[0] <= -0.5)
        best_match = (-leaks[0][0], leaks[0][1]) if leaks else (0.0, None)
        expected.append((doc_id, len(leaks), *best_match))
    assert [row[1] for row in expected] == [1, 1, 0, 0, 3, 1]

    items = benchmark(spark, [*ITEMS, (77, " ".join(ITEM)), (4, None)])
    result_df = find_contamination(documents(spark, enumerate(texts)), items)
    assert_same_rows(
        result_df.select("doc_id", "n_items", "coverage", "item_id"), expected
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus_dir):
    items = [
        t
        for (t,) in read_table_rows(corpus_dir, "benchmark", "text")
        if t and len(t.split()) > 3
    ]
    input_rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (n, any(item in (text or "") for item in items)) for n, text in input_rows
    ]
    assert any(flagged for _, flagged in expected)
    assert_same_rows(
        benchmark_leaks(spark, corpus_dir).select("doc_id", "contaminated"), expected
    )


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [(doc_id, " ".join(ITEM)) for doc_id in (None, 9103, 9103)]
    docs = documents(spark, edge_case_rows() + contaminated_rows)
    decontaminated_df = drop_contaminated(docs, benchmark(spark, ITEMS))
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), edge_case_rows())


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS), (ITEMS[:1], [])], ids=["docs", "items"]
)
def test_empty_input_flags_no_documents(spark, rows, items):
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(rows)
