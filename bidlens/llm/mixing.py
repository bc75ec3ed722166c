"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are reshuffled every epoch, concatenated up to the source's token target and
split into fixed-size token blocks. Slot i of the mix is assigned to the source whose cumulative
weight interval contains the i-th van der Corput point, and a source's n-th slot gets its n-th
block. Any contiguous range of the schedule therefore approximates the overall proportions.

Tokens are delimited by ASCII whitespace.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.frames import (
    KEY_COLUMNS,
    RANGE_BITS,
    WORD_PATTERN,
    join_skewed_groups,
    select_keyed_rows,
    let,
    row_key,
    stage,
    sanitize_text,
    with_prefix_sum,
)
from bidlens.operators.ordering import number_rows

_CONTENT_COLUMNS = ("source", "text")
_CELL_BITS = 6


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents`` has one row per input row, identified by ``serial``. ``schedule`` has one row per
    document segment in a block: ``n_tokens`` tokens, starting at ``doc_offset`` in the document,
    are placed at ``block_offset`` of the block in ``slot``. Slots define the block order, but their
    numbers are not contiguous.
    """

    documents: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and sampled tokens (``taken``)."""
        return self._taken().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def repeat_documents(self, docs: DataFrame) -> DataFrame:
        """Return the planned rows of ``docs`` in full, each repeated as often as it is sampled.

        The one document per source truncated at the target counts if at least half is sampled.
        """
        repeat_count = F.round(F.try_divide("taken", "size")).cast("long")
        key_counts = (
            self._taken()
            .groupBy(*KEY_COLUMNS)
            .agg(F.sum(repeat_count).alias("times"), F.count("*").alias("copies"))
        )
        sampled = select_keyed_rows(docs, _CONTENT_COLUMNS).join(
            key_counts.filter("times > 0"), KEY_COLUMNS
        )
        # Duplicate rows share a key, so distribute the key's repeat count among them.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(*KEY_COLUMNS).orderBy(*KEY_COLUMNS)
        )
        repeats = F.array_repeat(
            F.lit(0), F.expr("int((times + copies - copy) div copies)")
        )
        return (
            sampled.withColumn("copy", duplicate_rank)
            .select("_row", F.explode(repeats))
            .select("_row.*")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the block for each ``slot``, with its ``source``, ``n_tokens`` and ``text``.

        ``docs`` must be the rows the plan was built from. Whitespace within a segment is preserved,
        and a block's segments are joined by blank lines. ``doc_ids`` lists each segment's document.
        """
        segment = F.struct(
            "slot", "block_offset", "source", "doc_id", "doc_offset", "n_tokens"
        )
        doc_segments = self.schedule.groupBy("serial").agg(
            F.collect_list(segment).alias("pieces")
        )
        keyed_segments = doc_segments.join(
            self.documents.select("serial", *KEY_COLUMNS), "serial"
        )
        texts = docs.select(
            *row_key("doc_id", _CONTENT_COLUMNS), sanitize_text().alias("text")
        )

        def extract_segments(tokens: Column) -> Column:
            def with_text(segment: Column) -> Column:
                offset, count = (
                    segment[name].cast("int") for name in ("doc_offset", "n_tokens")
                )
                text = F.array_join(F.slice(tokens, offset + 1, count), "")
                return segment.withField("text", F.rtrim(text, F.lit(whitespace)))

            return F.transform("pieces", with_text)

        # Each text is shuffled and tokenized once, regardless of how many segments it produces.
        tokens = F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
        joined = texts.dropDuplicates(KEY_COLUMNS).join(
            keyed_segments.hint("merge"), KEY_COLUMNS
        )
        sorted_segments = F.sort_array(
            F.collect_list(F.struct("block_offset", "doc_id", "text"))
        )
        return (
            joined.select(F.inline(let(tokens, extract_segments)))
            .groupBy("slot", "source")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.array_join(sorted_segments["text"], "\n\n").alias("text"),
                sorted_segments["doc_id"].alias("doc_ids"),
            )
        )

    def _taken(self) -> DataFrame:
        token_counts = self.schedule.groupBy("serial").agg(
            F.sum("n_tokens").alias("taken")
        )
        return self.documents.join(token_counts, "serial", "left").fillna({"taken": 0})


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Schedule ``budget_share`` times the tokens in ``docs`` by the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed among the
    others by weight. Each source meets its target to the nearest token. Null is treated as a
    regular source. Documents without tokens and sources without a positive weight are not sampled,
    and multiple weights for a source are summed. Duplicate rows are separate documents. The plan
    depends only on the rows and the ``seed``, not on row order or partitioning.
    """
    doc_sizes = stage(
        docs.select(
            *row_key("doc_id", _CONTENT_COLUMNS),
            F.monotonically_increasing_id().alias("serial"),
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            _source_join_key(),
            F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
    documents = stage(
        join_skewed_groups(doc_sizes, sources, ["_source"], "source_rows", ["serial"])
    )
    slots = _assign_slots(sources, block_tokens)
    schedule = _split_into_blocks(documents, block_tokens, seed).join(
        slots, ["_source", "block"]
    )
    columns = [
        "slot",
        "block_offset",
        "source",
        "epoch",
        "doc_id",
        "doc_offset",
        "n_tokens",
    ]
    return MixPlan(documents, schedule.select(*columns, "serial"))


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select(
        F.col("source").cast("string"), F.lit(0).alias("corpus")
    ).distinct()
    ranked = number_rows(
        sources, "corpus", [F.asc_nulls_last("source")], "place", groups=1
    )
    weight = F.lit([float(value) for value in weight_cycle])[
        (F.col("place") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's token ``target`` and the corresponding integer ``quota``.

    Uses water-filling: tokens per unit of weight increase until the uncapped sources absorb the
    remaining budget. Weights are summed as decimals so that summation order can't change the plan.
    """
    decimal_weight = F.greatest("weight", F.lit(0)).cast("decimal(28, 12)")
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(decimal_weight).alias("weight")
    )
    totals = doc_sizes.groupBy("_source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources = stage(
        totals.join(source_weights, "_source", "left").fillna({"weight": 0})
    )

    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_tokens_per_weight = (
            budget_share * total_size - max_epochs * capped_size
        ) / float(uncapped_weight)
        if next_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = next_tokens_per_weight

    target = F.least(cap, weight * tokens_per_weight)
    quota = F.least(F.round(target).cast("long"), F.floor(cap))
    return sources.withColumns({"target": target, "quota": quota}).drop("weight")


def _assign_slots(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each ``slot`` to a source, with ``block`` as its rank among that source's slots.

    The first 2^m van der Corput points are the multiples of 2^-m in bit-reversed order. A source's
    interval spans one such step per block, so each block gets exactly one slot. Points beyond the
    last interval are skipped.
    """
    n_blocks = F.expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
    block_counts = sources.filter("quota > 0").select(
        "_source", n_blocks.alias("blocks"), F.xxhash64("_source").alias("draw")
    )
    n_bits = (block_counts.agg(F.sum("blocks")).first()[0] or 1).bit_length()
    intervals = with_prefix_sum(
        block_counts, F.col("blocks"), [], _draw_bucket(), ["draw", "_source"], "low"
    )

    # Bin adjacent points into cells to turn the range join into a balanced equi-join.
    high = F.col("low") + F.col("blocks") - 1
    cells = F.sequence(F.shiftright("low", _CELL_BITS), F.shiftright(high, _CELL_BITS))
    point = F.conv(F.reverse(F.lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    slot_ids = sources.sparkSession.range(2**n_bits)
    points = slot_ids.select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.shiftright("point", _CELL_BITS))
    candidates = points.join(
        intervals.withColumn("cell", F.explode(cells)).hint("merge"), "cell"
    )
    slots = stage(
        candidates.filter(F.col("point").between(F.col("low"), high)).select(
            "_source", "slot"
        )
    )
    range_bucket = F.shiftright("slot", max(n_bits - RANGE_BITS, 0))
    return with_prefix_sum(
        slots, F.lit(1), ["_source"], range_bucket, ["slot"], "block"
    )


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and split them into segments at block boundaries."""
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    doc_epochs = documents.filter("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(epochs)
    )
    hashed = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", *KEY_COLUMNS)
    )
    order_by = ["draw", *KEY_COLUMNS, "serial"]
    epoch_offsets = with_prefix_sum(
        hashed, F.col("size"), ["_source", "epoch"], _draw_bucket(), order_by, "before"
    )

    source_offsets = epoch_offsets.withColumn(
        "begin", F.expr("epoch * source_size + before")
    )
    sampled = source_offsets.filter("begin < quota").withColumn(
        "stop", F.expr("least(begin + size, quota)")
    )
    blocks = F.expr(
        f"sequence(begin div {block_tokens}, (stop - 1) div {block_tokens})"
    )
    block_start = F.col("block") * block_tokens
    segment_start = F.greatest("begin", block_start)
    return sampled.withColumn("block", F.explode(blocks)).withColumns(
        {
            "block_offset": segment_start - block_start,
            "doc_offset": segment_start - F.col("begin"),
            "n_tokens": F.least("stop", block_start + block_tokens) - segment_start,
        }
    )


def _draw_bucket() -> Column:
    return F.shiftright("draw", 64 - RANGE_BITS)
