"""Run a corpus operator on stored data. The output directory must not already exist."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from bidlens.llm.decontamination import drop_contaminated
from bidlens.llm.licenses import scan_licenses
from bidlens.llm.mixing import plan_mix
from bidlens.llm.personal_data import mask_personal_data
from bidlens.llm.quality import clean_documents
from bidlens.llm.repeats import remove_repeats
from bidlens.llm.simhash import drop_near_duplicates
from bidlens.llm.style_tree import extract_main_text
from bidlens.llm.token_encoding import TokenEncoding
from bidlens.llm.token_store import TokenStore
from bidlens.llm.warc import WarcArchive, read_warc_chunks
from bidlens.session import build_session
from bidlens.sources.files import write_parquet
from bidlens.sources.workspace import stage_scope

Arguments = argparse.Namespace

_OPTIONS = {
    "input": {
        "required": True,
        "help": "the Parquet table to read, or the folder of archives",
    },
    "output": {"required": True, "help": "where to write"},
    "benchmark": {"required": True, "help": "the Parquet table of test items"},
    "weights": {
        "required": True,
        "help": "a Parquet table with the weight of each source",
    },
    "tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "end-id": {"required": True, "type": int, "help": "the id that ends each document"},
    "block-tokens": {"default": 2048, "type": int, "help": "the words in a block"},
    "budget-share": {
        "default": 1.0,
        "type": float,
        "help": "the mix's size over the corpus's",
    },
    "max-epochs": {
        "default": 2.0,
        "type": float,
        "help": "how often a source may be taken",
    },
    "min-bytes": {"default": 400, "type": int, "help": "the shortest repeat to remove"},
    "min-coverage": {
        "default": 0.5,
        "type": float,
        "help": "the share of an item that is a leak",
    },
    "radius": {
        "default": 2,
        "type": int,
        "help": "the bits in which near duplicates may differ",
    },
}


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Extract the main text of each page, using the page ID as the document ID."""
    articles = extract_main_text(spark.read.parquet(args.input))
    write_parquet(articles.withColumnRenamed("page_id", "doc_id"), args.output)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Remove lines and documents that fail the quality rules."""
    write_parquet(clean_documents(spark.read.parquet(args.input)), args.output)


def _mask(spark: SparkSession, args: Arguments) -> None:
    """Mask email addresses, IP addresses, card numbers and phone numbers with placeholder tags."""
    write_parquet(mask_personal_data(spark.read.parquet(args.input)), args.output)


def _scan_licenses(spark: SparkSession, args: Arguments) -> None:
    """List the license names and notices in each document."""
    write_parquet(scan_licenses(spark.read.parquet(args.input)), args.output)


def _deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Keep one document from each cluster of near-duplicates."""
    docs = spark.read.parquet(args.input)
    write_parquet(drop_near_duplicates(docs, radius=args.radius), args.output)


def _remove_repeats(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate long repeated passages, keeping the first occurrence of each."""
    deduplicated = remove_repeats(spark.read.parquet(args.input), args.min_bytes)
    write_parquet(deduplicated.select("doc_id", "text", "spans"), args.output)


def _decontaminate(spark: SparkSession, args: Arguments) -> None:
    """Remove documents that contain a benchmark item."""
    docs, benchmark = map(spark.read.parquet, (args.input, args.benchmark))
    write_parquet(
        drop_contaminated(docs, benchmark, min_coverage=args.min_coverage), args.output
    )


def _mix(spark: SparkSession, args: Arguments) -> None:
    """Mix sources by weight into text blocks whose IDs define the training order."""
    docs, weights = map(spark.read.parquet, (args.input, args.weights))
    plan = plan_mix(
        docs, weights, args.budget_share, args.max_epochs, args.block_tokens
    )
    write_parquet(plan.blocks(docs).withColumnRenamed("slot", "doc_id"), args.output)


def _tokenize(spark: SparkSession, args: Arguments) -> None:
    """Tokenize documents and write compressed token IDs, ordered by document ID."""
    encoding = TokenEncoding(args.tokenizer, args.end_id)
    TokenStore(spark, args.output).write(spark.read.parquet(args.input), encoding)


def _write_warc(spark: SparkSession, args: Arguments) -> None:
    """Write pages to a WARC archive, deduplicating payloads."""
    WarcArchive(spark, args.output).write_pages(
        spark.read.parquet(args.input), datetime.now(UTC)
    )


def _read_warc(spark: SparkSession, args: Arguments) -> None:
    """Convert a directory of WARC files into a table of chunks."""
    write_parquet(read_warc_chunks(WarcArchive(spark, args.input).files()), args.output)


_COMMANDS = {
    "extract": (_extract,),
    "clean": (_clean,),
    "mask": (_mask,),
    "licenses": (_scan_licenses,),
    "deduplicate": (_deduplicate, "radius"),
    "cut-repeats": (_remove_repeats, "min-bytes"),
    "decontaminate": (_decontaminate, "benchmark", "min-coverage"),
    "mix": (_mix, "weights", "budget-share", "max-epochs", "block-tokens"),
    "tokenize": (_tokenize, "tokenizer", "end-id"),
    "write-warc": (_write_warc,),
    "read-warc": (_read_warc,),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser("bidlens.llm", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, *options) in _COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for option in ("input", "output", *options):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    with stage_scope():
        args.run(SparkSession.getActiveSession() or build_session(), args)
