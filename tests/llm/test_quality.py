"""Tests for line-level quality rules, and for quality metrics against a Python reference."""

import re
from collections import Counter

from pyspark.sql import functions as F

from bidlens.llm.quality import (
    QualityRules,
    assess_quality,
    clean_documents,
    first_failed_rule,
)
from bidlens.llm.queries import line_quality
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    assert_runs_in_jvm,
    documents,
    random_text,
    read_table_rows,
)

LINES = {
    "navigation": [
        "Home | News | Sport | Contact us.",
        "Shop > Shoes > Boots",
        " Read more… ",
    ],
    "boilerplate": ["© 2020 Example. ALL RIGHTS RESERVED.", "This site uses cookies."],
    "punctuation": [
        "cheap watches best price",
        "BUY!! NOW!! CHEAP!!",
        "win$$$ big*** today.",
    ],
    None: [
        *(
            "",
            "  ",
            "Yes.",
            "It costs $5 & rises 3%.",
            "Call me. +1 555 0100",
            "这是一个句子。",
        ),
        "Il dit « oui », puis « non ».",
        f"{random_text(1)} The court read the privacy policy aloud.",
    ],
}


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_each_line_fails_the_expected_rule(spark):
    expected = [(line, rule) for rule, lines in LINES.items() for line in lines]
    lines = documents(spark, ((0, line) for line, _ in expected))
    assert_same_rows(
        lines.select("text", first_failed_rule(F.col("text"), QualityRules())), expected
    )


def test_quality_metrics_match_reference(spark, corpus_dir):
    result_df = line_quality(spark, corpus_dir)
    assert_runs_in_jvm(result_df)
    input_rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    actual = collect_rows(result_df)
    assert_same_rows(
        (row[:7] for row in actual),
        ((n, *reference_quality_metrics(t or "")) for n, t in input_rows),
    )
    assert not any(row[6] and row[7] for row in actual)


def test_removes_failed_lines_then_drops_heavily_filtered_documents(spark):
    nav_line = LINES["navigation"][0]
    text = f"{random_text(1, 20)}\n\n{random_text(2, 20)}"
    unpunctuated_text = "\n".join(
        random_text(seed, 30).replace(".", "") for seed in (3, 4)
    )
    rows = [
        (1, f"{nav_line}\n{text}"),
        (2, f"{text}\n{unpunctuated_text}"),
        (3, None),
        *[(None, text)] * 2,
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.lit(0))
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    expected = [(doc_id, text, len(text)) for doc_id in (1, None, None)]
    assert_same_rows(cleaned_df.select("doc_id", "text", "n_chars"), expected)


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    predictions = collect_rows(
        line_quality(spark, medium_dir).filter("NOT base_failed")["doc_id", "kept"]
    )
    is_correct = [
        is_kept == labels[doc_id] for doc_id, is_kept in predictions if doc_id in labels
    ]
    assert sum(is_correct) > 0.99 * len(is_correct) > 100


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
