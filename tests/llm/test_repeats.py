"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bidlens.llm.queries import repeated_passages
from bidlens.llm.repeats import remove_repeats
from bidlens.llm.suffix_arrays import longest_previous_factors, suffix_array
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import documents, random_text, read_table_rows


def reference_span_removal(rows, window_size, keep_first):
    """Yield (doc_id, byte count, removed byte count, span count, retained bytes) per row.

    Rows must be in corpus order.
    """
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(t[i : i + window_size]) for i in range(len(t) - window_size + 1)]
        for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows, strict=True):
        removal_mask = np.zeros(len(text), bool)
        for i, window in enumerate(doc_windows):
            if window in seen or (counts[window] > 1 and not keep_first):
                removal_mask[i : i + window_size] = True
            seen.add(window)
        span_count = int((np.diff(removal_mask.astype(int), prepend=0) == 1).sum())
        retained = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        yield doc_id, len(text), int(removal_mask.sum()), span_count, retained


def reference_duplicate_passages(rows, window_size, keep_first):
    """Yield the duplicate word spans of each row. Rows must be in corpus order."""
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    windows = [
        [t[i : i + window_size] for i in range(len(t) - window_size + 1)] for t in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for words, doc_windows in zip(texts, windows, strict=True):
        duplicate_mask = np.zeros(len(words), int)
        for i, window in enumerate(doc_windows):
            if window in seen or (counts[window] > 1 and not keep_first):
                duplicate_mask[i : i + window_size] = 1
            seen.add(window)
        yield np.flatnonzero(np.diff(duplicate_mask, prepend=0, append=0)).reshape(
            -1, 2
        ).tolist()


def overlapping_text_rows():
    """Build rows that share substrings of varying lengths around 32 bytes, in varied contexts."""
    rng = Random(5)

    def random_padding(max_length):
        return "".join(rng.choices("ab\0é", k=rng.randint(0, max_length)))

    passage = "".join(rng.choices("abcdefg", k=90))
    texts = [
        random_padding(40) + passage[rng.randrange(45) : rng.randint(45, 90)]
        for _ in range(150)
    ]
    texts = [text + random_padding(40) for text in texts]
    boundary_texts = (
        "q" * 10 + "0123456789ABCDEF",
        "GHIJKLMNOPQRSTUV",
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    )
    return list(
        enumerate(
            [*texts, *texts[:5], *boundary_texts, "z" * 32, "y" * 33, "xyz" * 50, None]
        )
    )


@given(st.text("ab", min_size=6, max_size=60))
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
def test_longest_previous_factors_match_brute_force(text):
    starts = range(len(text) - 5)
    suffixes, lcp = suffix_array(text.encode(), np.array(starts), depth=6)
    expected = [
        max(
            (len(commonprefix([text[i : i + 6], text[j:]])) for j in range(i)),
            default=0,
        )
        for i in suffixes
    ]
    assert longest_previous_factors(suffixes, lcp).tolist() == expected


def test_repeated_passages_removes_all_occurrences(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    reference = zip(
        reference_span_removal(rows, 400, False),
        reference_duplicate_passages(rows, 51, False),
        strict=True,
    )
    expected = [
        (
            *stats,
            hashlib.sha256(retained).hexdigest(),
            sum(stop - start for start, stop in passages),
        )
        for (*stats, retained), passages in reference
    ]
    assert_same_rows(repeated_passages(spark, corpus_dir), expected)


def test_passage_over_fifty_short_words_is_reported_but_not_removed(spark, tmp_path):
    over_limit = [f"a{n}" for n in range(51)]
    at_limit = " ".join(f"b{n}" for n in range(50))
    passages = " ".join(over_limit), "\n\t".join(over_limit), at_limit, at_limit, ""
    rows = [
        (n, f"{random_text(n)} {text} {random_text(n + 10)}")
        for n, text in enumerate(passages)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = repeated_passages(spark, str(tmp_path))
    expected = [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_repeated_words"), expected
    )


@pytest.mark.parametrize(
    ("keep_first", "bucket_bytes"),
    [(True, 2**20), (False, 600)],
    ids=["first stays", "buckets split to the end"],
)
def test_overlapping_passages_match_reference(spark, keep_first, bucket_bytes):
    rows = [
        (n, text and " \n\r"[n % 3].join(text)) for n, text in overlapping_text_rows()
    ]
    result_df = remove_repeats(
        documents(spark, rows[::-1]), 400, keep_first, bucket_bytes, 32
    )
    passages = [
        list(map(list, row.passages)) for row in result_df.orderBy("doc_id").collect()
    ]
    assert passages == list(reference_duplicate_passages(rows, 32, keep_first))


def test_detects_passage_at_large_word_offset(spark):
    words = list(map(str, range(2**18 + 100)))
    start = 2**18 - 30
    stop = 2**18 + 70
    docs_df = documents(spark, [(1, " ".join(words)), (2, " ".join(words[start:stop]))])
    result_df = remove_repeats(docs_df, keep_first=False, passage_words=51)
    expected = [(1, start, stop), (2, 0, 100)]
    assert_same_rows(result_df.selectExpr("doc_id", "inline(passages)"), expected)


@pytest.mark.parametrize(
    ("keep_first", "bucket_bytes"),
    [(True, 2**20), (True, 100), (False, 3000)],
    ids=["first stays", "buckets split to the end", "hot buckets split"],
)
def test_overlapping_span_removal_matches_reference(spark, keep_first, bucket_bytes):
    rows = overlapping_text_rows()
    result_df = remove_repeats(
        documents(spark, rows[::-1]), 32, keep_first, bucket_bytes
    )
    columns = "doc_id", "n_bytes", "n_bytes - length(kept)", "size(spans)", "kept"
    assert_same_rows(
        result_df.selectExpr(*columns), reference_span_removal(rows, 32, keep_first)
    )


def test_identical_rows_are_not_deduplicated_against_each_other(spark):
    rows = overlapping_text_rows()
    result_df = remove_repeats(documents(spark, rows * 2), 32).select("doc_id", "kept")
    assert_same_rows(
        result_df,
        [(n, retained) for n, *_, retained in reference_span_removal(rows, 32, True)]
        * 2,
    )


def test_split_multibyte_character_yields_valid_utf8(spark):
    result_df = remove_repeats(
        documents(spark, [(1, "sharedé"), (2, "sharedè!")]), min_bytes=5
    )
    assert sorted(collect_rows(result_df.select("doc_id", "text"))) == [
        (1, "sharedé"),
        (2, "\ufffd!"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
