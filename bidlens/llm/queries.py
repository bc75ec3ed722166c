"""Queries that run each corpus operator with production settings on a full table in a data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.decontamination import find_contamination
from bidlens.llm.license_templates import FAMILY_NAMES, TEMPLATES
from bidlens.llm.licenses import scan_licenses
from bidlens.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from bidlens.llm.personal_data import KINDS, find_personal_data, format_spans
from bidlens.llm.quality import assess_quality
from bidlens.llm.repeats import remove_repeats
from bidlens.llm.simhash import find_near_duplicate_groups
from bidlens.llm.style_tree import extract_main_text
from bidlens.llm.token_encoding import TokenEncoding
from bidlens.llm.token_store import TokenStore
from bidlens.llm.warc import WarcArchive, read_warc_chunks, resolve_records
from bidlens.sources.tables import table_path
from bidlens.sources.workspace import work_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHT_CYCLE = (3, 1, 2)

_REPARTITION_FILE_SIZE_RANGE = range(2 * 2**20, 128 * 2**20)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory.

    A single medium-sized file has one Parquet row group and is read by one task, even though its
    texts take seconds to process. Such a table is repartitioned to use all cores.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    metadata_row = (
        len(df.inputFiles()) == 1 and df.select(df.metadataColumn("_metadata")).first()
    )
    should_repartition = (
        metadata_row and metadata_row[0].file_size in _REPARTITION_FILE_SIZE_RANGE
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if should_repartition
        else df
    )


def store_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> TokenStore:
    """Tokenize ``docs`` into a new token store.

    ``path`` defaults to a work folder and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store = TokenStore(
        docs.sparkSession, path or work_folder(docs.sparkSession, "tokens")
    )
    store.write(docs, TokenEncoding(tokenizer_path, END_ID, wordwise=True))
    return store


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE),
        budget_share=1.5,
        max_epochs=2,
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids, and read back each one's start offset, length and CRC-32."""
    return store_tokens(read_table(spark, data_dir, "documents")).checksums()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `training_mix` takes from each document, with its source's target."""
    return training_mix(read_table(spark, data_dir, "documents")).usage()


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts and ``kept`` flag."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("clean_text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the unobfuscated ones."""
    unobfuscated = F.filter("spans", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(unobfuscated, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(unobfuscated), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, and read back each record's metadata."""
    archive = WarcArchive(spark, work_folder(spark, "warc"))
    archive.write_pages(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = resolve_records(read_warc_chunks(archive.files()))
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all copies of every repeated 400-byte substring.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, removed or not.
    """

    def sum_span_lengths(column_name: str) -> Column:
        return F.expr(
            f"aggregate({column_name}, 0L, (total, span) -> total + span.stop - span.start)"
        )

    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(
        docs, min_bytes=400, keep_first=False, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_repeated_words"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and its near-duplicate group (Hamming distance <= 2)."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, radius=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each document's license family mentions, and report the labels and top score of all matches."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    return scan_licenses(read_table(spark, data_dir, "documents"), TEMPLATES).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["first_word"]).alias("first_word"),
        F.array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order, and identify the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark)
    return contamination.withColumn("n_tiles", F.size("tiles").cast("long")).drop(
        "tiles"
    )
