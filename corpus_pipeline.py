"""Corpus preparation pipeline: clean, deduplicate, decontaminate, mix and tokenize documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See `bidlens.llm` for how nulls, duplicate rows and
empty tables are handled.
"""

import argparse
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidlens.llm.decontamination import drop_contaminated
from bidlens.llm.frames import stage
from bidlens.llm.quality import clean_documents
from bidlens.llm.queries import read_table, store_tokens, training_mix
from bidlens.llm.simhash import drop_near_duplicates
from bidlens.llm.token_store import TokenStore
from bidlens.session import build_session
from bidlens.sources.files import write_parquet
from bidlens.sources.filesystem import JobProgress
from bidlens.sources.workspace import stage_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including empty documents."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target."""
    return training_mix(docs).repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids, then read them back and return offset, length and CRC-32."""
    return store_tokens(docs).checksums()


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with stage_scope() as materialize_result:
        for _, stage_fn in STAGES:
            with stage_scope() as materialize_stage:
                docs = stage(stage_fn(spark, docs, sf_dir), materialize_stage)
        return materialize_result(docs)


def prepare(spark: SparkSession, sf_dir: str, output: str) -> TokenStore:
    """Like `run`, but persist each stage's documents and the token store under ``output``.

    If interrupted, rerun with the same arguments to resume after the last completed stage.
    """

    def write_stage(stage_fn: Stage, docs: DataFrame, path: str) -> None:
        write_parquet(stage_fn(spark, docs, sf_dir), path)

    *filter_stages, (final_stage_name, _) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in filter_stages:
        docs = spark.read.parquet(
            _run_stage_once(
                spark, f"{output}/{name}", partial(write_stage, stage_fn, docs)
            )
        )
    return TokenStore(
        spark,
        _run_stage_once(
            spark, f"{output}/{final_stage_name}", partial(store_tokens, docs)
        ),
    )


def _run_stage_once(
    spark: SparkSession, stage_dir: str, write_fn: Callable[[str], object]
) -> str:
    """Run a stage unless it has already completed, and return its output path.

    Each attempt writes to a new subdirectory.
    """
    progress = JobProgress(spark, stage_dir)
    if not progress.finished():
        attempt = f"attempt-{uuid.uuid4().hex}"
        with stage_scope():
            write_fn(f"{stage_dir}/{attempt}")
        progress.record(attempt)
    return f"{stage_dir}/{min(progress.finished())}"


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus for training, and print the path of its token store."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="where to write, or where to resume"
    )
    args = parser.parse_args(argv)
    print(
        prepare(
            SparkSession.getActiveSession() or build_session(), args.data, args.output
        ).path
    )


if __name__ == "__main__":
    main()
