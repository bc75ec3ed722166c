"""Licence scanning by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to an index of template n-grams. An exact copy
of a template has all its hits on one *diagonal* (document position minus template offset), and each
inserted or deleted word shifts later hits to an adjacent diagonal. Hits are therefore grouped by
diagonal, nearby diagonals are merged into bands, and each band is verified by aligning its words
with the template in order. Only hits are shuffled, never document text.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlens.llm.frames import KEY_COLUMNS, select_keyed_texts
from bidlens.llm.license_templates import TEMPLATES, Template
from bidlens.sources.files import small_table

# An index of this many template n-grams takes about 32 MB. Larger ones use a shuffle join.
MAX_BROADCAST_NGRAMS = 250_000

# Listing the separators individually lets Java use a lookup table, which is faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TEMPLATE_COLUMNS = ["template", "label", "length", "width"]
_NGRAM_SCHEMA = "template int, label string, length int, width int, offset int, gram string, marked boolean"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 6,
    min_score: float = 0.8,
) -> DataFrame:
    """Return one row per document with ``n_words`` and its licence ``matches`` in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case.
    Each match has a zero-based ``first_word`` and ``last_word``, the index of its ``template`` in
    ``templates``, a ``label`` and a ``score``. The score is the fraction of template words matched
    in order, and is at least ``min_score``. A single edit may shift words by up to ``max_shift``,
    capped at an eighth of the template length so that licence names must match exactly. Null and
    empty texts have no matches, and duplicate rows each get the matches for their text.
    """
    texts = select_keyed_texts(docs)
    hits = _find_ngram_hits(texts, templates, ngram_size)
    diagonal = (F.col("place") - F.col("offset")).alias("diagonal")
    votes = hits.groupBy(*KEY_COLUMNS, *_TEMPLATE_COLUMNS, diagonal).agg(
        F.collect_set(F.struct("place", "offset")).alias("hits"),
        F.max("marked").alias("marked"),
    )
    spans = _verify_alignments(_group_diagonal_bands(votes, max_shift)).filter(
        F.col("score") >= min_score
    )
    match = F.struct("first_word", "last_word", "template", "label", "score")
    doc_matches = spans.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    n_words = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("n_words")
    joined = texts.select(*KEY_COLUMNS, "doc_id", n_words).join(
        doc_matches, KEY_COLUMNS, "left"
    )
    return joined.select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _generate_template_ngrams(
    templates: Sequence[Template], ngram_size: int
) -> Iterator[tuple]:
    """Yield each template's n-grams, or a single shorter one if it has fewer than n words."""

    def tokenize(text: str) -> list[str]:
        return re.findall(_WORD_PATTERN, text.encode().lower().decode())

    for template_index, template in enumerate(templates):
        words = tokenize(template.text)
        marker = " ".join(tokenize(template.marker))
        if not words:
            raise ValueError(f"A template for {template.label!r} has no words")
        width = min(ngram_size, len(words))
        for offset in range(len(words) - width + 1):
            ngram = " ".join(words[offset : offset + width])
            matches_marker = (
                not marker
                or f" {marker} " in f" {ngram} "
                or f" {ngram} " in f" {marker} "
            )
            yield template_index, template.label, len(
                words
            ), width, offset, ngram, matches_marker


def _find_ngram_hits(
    texts: DataFrame, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Find exact n-gram matches, with their document position ``place`` and template ``offset``."""
    ngrams = list(_generate_template_ngrams(templates, ngram_size))
    widths = sorted({width for _, _, _, width, *_ in ngrams}) or [ngram_size]
    index = small_table(texts.sparkSession, ngrams, StructType.fromDDL(_NGRAM_SCHEMA))
    index = index.withColumn("hash", F.xxhash64(F.split("gram", " ")))
    index = (
        F.broadcast(index)
        if len(ngrams) <= MAX_BROADCAST_NGRAMS
        else index.hint("merge")
    )

    lowercased = F.translate("text", _UPPER, _UPPER.lower())
    tokenized = texts.select(
        *KEY_COLUMNS,
        F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words"),
    )
    shifted = (
        F.slice("words", n + 1, F.size("words")).alias(f"w{n}")
        for n in range(widths[-1])
    )
    doc_ngrams = tokenized.select(
        *KEY_COLUMNS, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run")
    )
    ngram_words = [F.col(f"run.w{n}") for n in range(widths[-1])]
    # Spark hashes an array the same way as its elements in sequence, each hash seeding the next.
    hashed = doc_ngrams.withColumn(
        "hash", F.explode(F.array(*(F.xxhash64(*ngram_words[:w]) for w in widths)))
    )
    is_exact_match = F.array_join(
        F.slice(F.array(*ngram_words), 1, F.col("width")), " "
    ) == F.col("gram")
    return hashed.join(index, "hash").filter(is_exact_match)


def _group_diagonal_bands(votes: DataFrame, max_shift: int) -> DataFrame:
    """Merge nearby diagonals into bands of hits in text order, keeping bands with the marker."""
    window = Window.partitionBy(*KEY_COLUMNS, "template").orderBy("diagonal")
    max_gap = F.least(F.expr("length div 8"), F.lit(max_shift))
    gaps = votes.withColumn(
        "opens", F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    )
    banded = gaps.withColumn("band", F.count_if("opens").over(window))
    bands = banded.groupBy(*KEY_COLUMNS, *_TEMPLATE_COLUMNS, "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.max("marked").alias("marked"),
    )
    return bands.filter("marked")


def _verify_alignments(bands: DataFrame) -> DataFrame:
    """Score each band, counting only words that advance in both the text and the template."""

    def make_state(
        text_end: Column, template_end: Column, matched_words: Column
    ) -> Column:
        ends = text_end.alias("text"), template_end.alias("template")
        return F.struct(*ends, matched_words.alias("words"))

    def extend_alignment(acc: Column, hit: Column) -> Column:
        text_end = hit["place"] + F.col("width")
        template_end = hit["offset"] + F.col("width")
        added_words = F.least(
            "width", text_end - acc["text"], template_end - acc["template"]
        )
        next_state = make_state(text_end, template_end, acc["words"] + added_words)
        return F.when(added_words > 0, next_state).otherwise(acc)

    aligned = bands.withColumn(
        "walk", F.aggregate("hits", make_state(*[F.lit(0)] * 3), extend_alignment)
    )
    return aligned.withColumns(
        {
            "first_word": F.col("hits")[0]["place"].cast("long"),
            "last_word": F.col("walk.text").cast("long") - 1,
            "score": F.col("walk.words") / F.col("length"),
        }
    )
