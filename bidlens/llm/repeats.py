"""Exact substring deduplication using suffix arrays and longest-previous-factor (LPF) arrays.

A corpus-wide suffix array doesn't fit on one machine, so suffixes are partitioned into buckets by
their *anchor*, the minimizer of their first ``min_bytes`` bytes. Suffixes with a common prefix of
that length have the same anchor, so per-bucket suffix arrays find every repeat. Adjacent suffixes
usually have the same anchor and are grouped into a *segment*.

Only hashes are shuffled until the suffixes are sorted. Segments with a unique anchor are filtered
out, and identical segments are deduplicated to their first occurrence. Buckets that are still too
large for one task are repartitioned using longer anchors.

Word-level repeats are found the same way, after replacing each word with its hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from bidlens.llm.frames import (
    KEY_COLUMNS,
    join_skewed_groups,
    select_keyed_texts,
    let,
    stage,
)
from bidlens.llm.suffix_arrays import (
    longest_previous_factors,
    minimizer_runs,
    suffix_array,
)
from bidlens.llm.tasks import Rows, map_rows
from bidlens.sources.workspace import stage_scope

# A chunk is a whole document, or a segment of one that starts at symbol offset ``base``.
_CHUNK_KEY = [*KEY_COLUMNS, "base"]
_RUN_COLUMNS = [*KEY_COLUMNS, "start", "stop"]
_SCAN_BATCH_SIZE = 2**18
_SORT_BATCH_SIZE = 2**12

# Word hash collisions only matter within passages that are otherwise identical.
_WORD_HASH_BYTES = 6


@dataclass(frozen=True)
class _SearchConfig:
    """Settings for finding repeats of ``length`` symbols of ``width`` bytes each. Offsets are in symbols."""

    length: int
    width: int
    keep_first: bool
    bucket_bytes: int

    @property
    def min_bytes(self) -> int:
        return self.length * self.width

    @property
    def bucket_suffixes(self) -> int:
        return self.bucket_bytes // self.min_bytes


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    bucket_bytes: int = 32 * 2**20,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the
    same document. Occurrences may overlap. If ``keep_first`` is false, the first occurrence is
    removed too. Substrings never cross document boundaries and are matched against the original
    input. ``bucket_bytes`` limits how much suffix data a task sorts at once, and doesn't affect
    the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed byte ``spans``, the
    ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD replacing truncated characters.
    Texts with the same id are ordered by their hash. Rows with the same id and text are duplicates
    of each other, but neither counts as earlier.

    Byte matching can miss a repeat of many words if they are short or the whitespace differs. If
    ``passage_words`` is set, an extra ``passages`` column lists the maximal zero-based word spans
    covered by n-grams of that length that repeat under the same rules. These spans are only
    reported and don't affect what is kept.
    """
    texts = select_keyed_texts(docs).select(
        *KEY_COLUMNS, "doc_id", F.col("text").cast("binary").alias("data")
    )
    with stage_scope() as keep:
        spans = stage(
            _find_repeated_spans(
                texts, _SearchConfig(min_bytes, 1, keep_first, bucket_bytes)
            ),
            keep,
        )

    # Force a sort-merge join: spans grow with the corpus, and their file size is a poor estimate
    # of their size in memory.
    joined = texts.join(spans.hint("merge"), KEY_COLUMNS, "left")
    extra_columns = []
    if passage_words:
        config = _SearchConfig(
            passage_words, _WORD_HASH_BYTES, keep_first, bucket_bytes
        )
        joined = joined.join(
            _find_repeated_passages(texts, config).hint("merge"), KEY_COLUMNS, "left"
        )
        extra_columns = [F.coalesce("passages", F.array()).alias("passages")]

    retained_bytes = F.when(F.isnull("spans"), F.col("data")).otherwise(
        _bytes_outside_spans()
    )
    return joined.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        retained_bytes.alias("kept"),
        F.make_valid_utf8(retained_bytes.cast("string")).alias("text"),
        *extra_columns,
    )


def _find_repeated_passages(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return the repeated word spans, as ``passages``, for each document that has any."""

    def hash_words(rows: Rows) -> Rows:
        for *key, data in rows:
            yield *key, _hash_words(data)

    schema = "_id long, _tag long, data binary"
    with stage_scope() as keep:
        hashed = stage(map_rows(texts.select(*KEY_COLUMNS, "data"), hash_words, schema))
        return stage(_find_repeated_spans(hashed, config), keep).withColumnRenamed(
            "spans", "passages"
        )


def _hash_words(data: bytes) -> bytes:
    """Split on ASCII whitespace and return the concatenated word hashes."""
    blocks = []
    while words := data.split(maxsplit=_SCAN_BATCH_SIZE):
        data = words.pop() if len(words) > _SCAN_BATCH_SIZE else b""
        digests = np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint8)
        blocks.append(digests.reshape(len(words), -1)[:, :_WORD_HASH_BYTES].tobytes())
    return b"".join(blocks)


def _find_repeated_spans(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return the maximal repeated ``spans`` for each document that has any."""
    length = config.length
    anchor_lengths = sorted({max(length // 3, 1), length - length // 16, length})
    chunks = texts.select(*KEY_COLUMNS, F.lit(0).alias("base"), "data")
    return _merge_runs(_find_repeated_runs(chunks, anchor_lengths, config))


def _find_repeated_runs(
    chunks: DataFrame, anchor_lengths: list[int], config: _SearchConfig
) -> DataFrame:
    """Find repeated ranges, which may overlap. Recurse on oversized buckets with the next anchor length."""
    segments = _find_candidate_segments(chunks, config, anchor_lengths[0])
    first = F.min(F.struct(*_RUN_COLUMNS, "base")).alias("first")
    distinct_segments = stage(
        segments.groupBy("anchor", "digest").agg(first, F.count("*").alias("copies"))
    )

    repeated = distinct_segments.filter("copies > 1")
    joined = join_skewed_groups(
        segments, repeated, ["anchor", "digest"], "copies", _RUN_COLUMNS
    )
    is_duplicate = (
        F.struct(*_RUN_COLUMNS, "base") > F.col("first")
        if config.keep_first
        else F.col("copies") > 1
    )
    runs = joined.filter(is_duplicate).select(*_RUN_COLUMNS)

    members = stage(
        _get_bucket_members(
            distinct_segments.select("anchor", "first.*"), chunks, config
        )
    )
    is_final = (F.col("suffixes") <= config.bucket_suffixes) | F.lit(
        len(anchor_lengths) == 1
    )
    runs = runs.union(_find_bucket_repeats(members.filter(is_final), config))
    oversized = members.filter(~is_final).select(
        *KEY_COLUMNS, F.col("start").alias("base"), "data"
    )
    return (
        runs
        if oversized.isEmpty()
        else runs.union(_find_repeated_runs(oversized, anchor_lengths[1:], config))
    )


def _find_candidate_segments(
    chunks: DataFrame, config: _SearchConfig, anchor_length: int
) -> DataFrame:
    """Return the offsets, ``anchor`` hash and ``digest`` of each segment whose anchor isn't unique."""
    length, width = config.length, config.width

    def split_into_segments(rows: Rows) -> Rows:
        for *key, base, data in rows:
            for offset in range(0, len(data) // width - length + 1, _SCAN_BATCH_SIZE):
                block = data[
                    offset * width : (offset + _SCAN_BATCH_SIZE + length - 1) * width
                ]
                starts, anchors = minimizer_runs(block[::width], length, anchor_length)
                stops = np.append(starts[1:] + length - 1, len(block) // width)
                doc_offsets = starts + base + offset, stops + base + offset
                anchor_hashes = _hash_ranges(
                    block, anchors * width, (anchors + anchor_length) * width
                )
                digests = _hash_ranges(block, starts * width, stops * width)
                yield *key, base, *doc_offsets, anchor_hashes, digests

    array_columns = ("start", "stop", "anchor", "digest")
    schema = "_id long, _tag long, base long, " + ", ".join(
        f"{c} array<long>" for c in array_columns
    )
    staged = stage(
        map_rows(
            chunks.filter(F.length("data") >= config.min_bytes),
            split_into_segments,
            schema,
        )
    )
    segments = staged.select(*_CHUNK_KEY, F.inline(F.arrays_zip(*array_columns)))
    shared_anchors = stage(segments.groupBy("anchor").count().filter("count > 1"))
    return stage(
        join_skewed_groups(
            segments, shared_anchors, ["anchor"], "count", _RUN_COLUMNS
        ).filter("count > 1")
    )


def _hash_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    ranges = zip(starts.tolist(), stops.tolist(), strict=True)
    return np.array(
        [xxh3_64_intdigest(data[start:stop]) for start, stop in ranges], np.uint64
    ).view(np.int64)


def _get_bucket_members(
    segments: DataFrame, chunks: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Return the bytes of each segment in a multi-segment bucket, with the bucket's suffix count.

    A single-segment bucket can't contain a repeat: identical windows have their anchors at the same
    relative offset, while all windows in a segment share one absolute anchor position.
    """
    suffix_count = F.sum(F.expr("stop - start") - (config.length - 1)).alias("suffixes")
    buckets = (
        segments.groupBy("anchor")
        .agg(F.count("*").alias("size"), suffix_count)
        .filter("size > 1")
    )
    members = join_skewed_groups(
        segments, buckets, ["anchor"], "size", _RUN_COLUMNS
    ).filter("size > 1")
    member = F.struct("anchor", "suffixes", "start", "stop")
    members_by_chunk = members.groupBy(*_CHUNK_KEY).agg(
        F.collect_list(member).alias("members")
    )
    source_chunks = chunks.join(
        members_by_chunk.hint("merge"), _CHUNK_KEY
    ).dropDuplicates(_CHUNK_KEY)
    exploded = source_chunks.select(*_CHUNK_KEY, "data", F.inline("members"))
    byte_offset = F.expr("start - base") * config.width
    byte_length = F.expr("stop - start") * config.width
    return exploded.withColumn(
        "data", F.substring("data", byte_offset + 1, byte_length)
    )


def _find_bucket_repeats(members: DataFrame, config: _SearchConfig) -> DataFrame:
    """Find the repeated ranges within each bucket. Small buckets are batched into one suffix array."""

    def process_buckets(rows: Rows) -> Rows:
        batch, suffix_count = [], 0
        for _, bucket in groupby(rows, itemgetter(0)):
            for _, *segment in bucket:
                batch.append(segment)
                suffix_count += len(segment[-1]) // config.width - config.length + 1
            if suffix_count >= _SORT_BATCH_SIZE:
                yield from _find_segment_repeats(batch, config)
                batch, suffix_count = [], 0
        if batch:
            yield from _find_segment_repeats(batch, config)

    partitioned = members.select("anchor", *KEY_COLUMNS, "start", "data").repartition(
        "anchor"
    )
    schema = "_id long, _tag long, start long, stop long"
    return map_rows(partitioned.sortWithinPartitions("anchor"), process_buckets, schema)


def _find_segment_repeats(
    segments: list[list], config: _SearchConfig
) -> Iterator[tuple]:
    """Concatenate segments in corpus order and yield the ranges where the LPF is at least ``min_bytes``."""
    segments = sorted(segments)
    texts = [segment[-1] for segment in segments]
    sizes = [len(text) // config.width for text in texts]
    ends = np.cumsum(sizes)
    bounds = zip(ends.tolist(), sizes, strict=True)
    starts = np.concatenate(
        [np.arange(end - size, end - config.length + 1) for end, size in bounds]
    )

    order, lcp = suffix_array(b"".join(texts), starts * config.width, config.min_bytes)
    lpf = longest_previous_factors(order, lcp)
    if not config.keep_first:
        lpf = np.maximum(lpf, longest_previous_factors(-order, lcp))

    repeat_starts = np.sort(starts[order[lpf >= config.min_bytes]])
    segment_indices = np.searchsorted(ends, repeat_starts, side="right")
    gapped_starts = repeat_starts + segment_indices
    first_indices = np.flatnonzero(np.diff(gapped_starts, prepend=-2) != 1)
    last_indices = np.flatnonzero(np.diff(gapped_starts, append=-2) != 1)
    for first, last in zip(first_indices, last_indices, strict=True):
        *key, start, _ = segments[segment_indices[first]]
        offset = start - int(
            ends[segment_indices[first]] - sizes[segment_indices[first]]
        )
        yield *key, int(repeat_starts[first]) + offset, int(
            repeat_starts[last]
        ) + offset + config.length


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent runs into a sorted ``spans`` array."""
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = runs.withColumn("opens", F.col("start") > prev_max_stop)
    numbered = flagged.withColumn("span", F.count_if("opens").over(window))
    span = F.struct(F.min("start").alias("start"), F.max("stop").alias("stop"))
    spans = numbered.groupBy(*KEY_COLUMNS, "span").agg(span.alias("bytes"))
    return spans.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("bytes")).alias("spans")
    )


def _bytes_outside_spans() -> Column:
    """Return ``data`` with its ``spans`` removed. Casts between binary and string are lossless."""
    gap_starts = F.array_prepend("spans.stop", F.lit(0).cast("long"))
    gap_stops = F.array_append("spans.start", F.length("data").cast("long"))

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            gap_starts,
            gap_stops,
            lambda a, b: F.substring(data, a + 1, b - a).cast("string"),
        )

    # Bind ``data`` first to avoid copying the whole text out of its row for every span.
    return F.array_join(let(F.col("data"), extract_gaps), "").cast("binary")
