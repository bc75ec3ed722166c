"""Tests for license name detection against a reference scan, and for fuzzy notice matching."""

import re

import pytest

from bidlens.llm.license_templates import NOTICES
from bidlens.llm.licenses import scan_licenses
from bidlens.llm.queries import license_labels
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import documents, random_text, read_table_rows

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TEXTS = {notice.label: notice.text for notice in NOTICES}


def reference_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    ngrams = (
        (pos, words[pos : pos + n], n) for pos in range(len(words)) for n in (2, 3)
    )
    matches = {
        pos: PHRASES[phrase]
        for pos, ngram, n in ngrams
        if (phrase := " ".join(ngram)) in PHRASES
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_license_family_names_match_reference(spark, corpus_dir, tmp_path):
    texts = [
        "MIT License, mit_license\nMit-LICENSE mit mit license license",
        "permit license; émit license; mit licenses; MİT license; apache x license",
        "general public general public license apache license",
        "general public",
    ]
    rows = (
        read_table_rows(corpus_dir, "documents", "doc_id", "text")
        + [*enumerate(texts, 5000)] * 2
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(license_labels(spark, str(tmp_path)))
    assert_same_rows(
        (row[:6] for row in actual),
        ((n, *reference_license_scan(t or "")) for n, t in rows),
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert score == bool(labels)


def test_matches_edited_notices_but_not_fragments(spark):
    edited_notice = (
        TEXTS["mit"]
        .replace("any person", "each and every person")
        .replace("merge, ", "")
    )
    words = TEXTS["bsd"].split()
    texts = {
        1: f"{random_text(1, 10)} {edited_notice} {random_text(2)}",
        2: TEXTS["gpl"].replace("GNU", "GNU Lesser"),
        3: " ".join([*words[20:], *words[:20]]),
        4: " ".join([*words[:20], random_text(3), *words[20:]]),
        5: f"{TEXTS['bsd']}\n{TEXTS['bsd'].upper()}",
    }
    matches_by_doc = {
        r.doc_id: r.matches
        for r in scan_licenses(documents(spark, texts.items())).collect()
    }

    (match,) = matches_by_doc[1]
    assert (match.label, match.first_word, match.last_word) == ("mit", 10, 59)
    assert match.score == pytest.approx(47 / 49)
    assert [(m.label, m.last_word - m.first_word) for m in matches_by_doc[2]] == [
        ("lgpl", 3),
        ("gpl", 2),
    ]
    assert matches_by_doc[3] == matches_by_doc[4] == []
    assert [(m.label, m.score) for m in matches_by_doc[5]] == [("bsd", 1.0)] * 2


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
