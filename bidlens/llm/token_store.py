"""Token id storage: one Zstandard frame per document, compressed with a shared dictionary.

The dictionary helps compress short documents, which have little context of their own, and any
document can be fetched with a single range read. A store is a directory containing:

- ``dictionary/``: one Parquet row with the dictionary, its SHA-256 and the bytes per id.
- ``shards/``: files that start with a magic number and that SHA-256, followed by the frames of
  consecutive documents. A frame holds little-endian unsigned ids and a checksum.
- ``index/``: a Parquet row per document with the file, offset and length of its frame.

Each task attempt writes its own file, and only the attempt that Spark commits is indexed, so
executor loss and speculative execution can't corrupt a store.
"""

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidlens.functions.hashing import deterministic_uniform
from bidlens.llm.frames import KEY_COLUMNS, select_keyed_texts
from bidlens.llm.tasks import Rows, create_file, map_rows, open_file
from bidlens.llm.token_encoding import Encoder, TokenEncoding
from bidlens.sources.filesystem import qualify_path

MAGIC = b"TOKZSTD1"

_INDEX_SCHEMA = (
    "doc_id long, shard int, file string, offset long, n_bytes long, "
    "tokens_before long, n_tokens long"
)
_SAMPLE_TEXT_BYTES = 8192
_READ_AHEAD_BYTES = 4 * 2**20


class TokenStore:
    """A token store in the directory ``path``, which must be accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = qualify_path(spark, path)

    def write(
        self,
        docs: DataFrame,
        encoding: TokenEncoding,
        dictionary_bytes: int = 112 * 1024,
        sample_documents: int = 2000,
        level: int = 3,
    ) -> None:
        """Tokenize and write all documents in ascending ``doc_id`` order. The store must be new.

        A null or empty text is stored as just the end id. Null ids sort last, rows with the same id
        are ordered by text hash, and duplicate rows are preserved. The dictionary is trained on at
        most ``sample_documents`` texts of up to 8 KiB, and is empty if there are too few samples.
        Each shuffle partition becomes a shard.
        """
        tokenizer_json = Path(encoding.tokenizer_file).read_text(encoding="utf-8")
        max_id = max(
            encoding.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        id_bytes = 2 if max_id < 2**16 else 4
        json_bc = self._spark.sparkContext.broadcast(tokenizer_json)
        shard_dir = f"{self.path}/shards"

        def encode_rows(rows: Rows) -> Rows:
            return Encoder(encoding, json_bc.value, id_bytes).encode(rows)

        def train(rows: Rows) -> Rows:
            content = _train_dictionary(
                [ids for _, ids in encode_rows(rows)], dictionary_bytes, level
            )
            yield content, hashlib.sha256(content).hexdigest(), id_bytes

        texts = select_keyed_texts(docs)
        sample = _sample_texts(texts, sample_documents).select("doc_id", "text")
        # Add an empty text so that the training task runs even if the sample has no rows.
        training_df = sample.union(
            self._spark.range(1).withColumn("text", F.lit(""))
        ).coalesce(1)
        dictionary_df = map_rows(
            training_df, train, "content binary, sha256 string, id_bytes int"
        )
        dictionary_df.write.parquet(f"{self.path}/dictionary")
        dictionary, _ = self._dictionary()

        def write_shard(rows: Rows) -> Rows:
            return _write_shard(
                encode_rows(rows), shard_dir, dictionary, id_bytes, level
            )

        sorted_df = texts.repartitionByRange(*KEY_COLUMNS).sortWithinPartitions(
            *KEY_COLUMNS
        )
        index_df = map_rows(
            sorted_df.select("doc_id", "text"), write_shard, _INDEX_SCHEMA
        )
        index_df.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Return each document's frame location and its global token offset, ``start``."""
        entries = self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")
        # There is one shard per write task, so this aggregate is small regardless of corpus size.
        totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        running_total = F.sum("total").over(
            Window.partitionBy(F.isnull("shard")).orderBy("shard")
        )
        shard_offsets = totals.select(
            "shard", (running_total - F.col("total")).alias("base")
        )
        joined_df = entries.join(F.broadcast(shard_offsets), "shard")
        start = F.expr("base + tokens_before").alias("start")
        return joined_df.select(
            "doc_id", start, "n_tokens", "file", "offset", "n_bytes"
        )

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for the given documents, or all by default."""
        return self._decode(
            doc_ids, lambda ids: (ids.astype(np.int64),), "ids array<long>"
        )

    def checksums(self) -> DataFrame:
        """Decode every frame to ``n_tokens`` and the CRC-32 of its ids as 32-bit little-endian."""

        def compute_checksum(ids: np.ndarray) -> tuple:
            return len(ids), zlib.crc32(ids.astype("<u4"))

        return self._decode(None, compute_checksum, "n_tokens long, ids_crc32 long")

    def _dictionary(self) -> tuple[bytes, int]:
        row = self._spark.read.parquet(f"{self.path}/dictionary").first()
        return bytes(row.content), row.id_bytes

    def _decode(
        self,
        doc_ids: Sequence[int] | None,
        transform: Callable[[np.ndarray], tuple],
        schema: str,
    ) -> DataFrame:
        (dictionary, id_bytes), shard_dir = self._dictionary(), f"{self.path}/shards"
        entries = self.index().select("file", "offset", "n_bytes", "doc_id", "start")
        if doc_ids is None:
            # The index is far smaller than the frames, so its input splits give too few tasks.
            n_partitions, read_ahead = (
                max(len(entries.inputFiles()), 1),
                _READ_AHEAD_BYTES,
            )
            entries = entries.repartitionByRange(
                n_partitions, "start"
            ).sortWithinPartitions("start")
        else:
            entries, read_ahead = entries.filter(F.col("doc_id").isin(list(doc_ids))), 0

        def decode(rows: Rows) -> Rows:
            for doc_id, start, ids in _read_frames(
                rows, shard_dir, dictionary, read_ahead
            ):
                yield doc_id, start, *transform(np.frombuffer(ids, f"<u{id_bytes}"))

        return map_rows(entries, decode, f"doc_id long, start long, {schema}")


def _sample_texts(texts: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` short texts, prefiltered map-side."""
    with_draw = texts.withColumn(
        "draw", deterministic_uniform(KEY_COLUMNS, 0, "dictionary")
    )
    sample = with_draw.filter(F.col("draw") < 4 * size / max(texts.count(), 1))
    return (
        sample.filter(F.octet_length("text") <= _SAMPLE_TEXT_BYTES)
        .orderBy("draw")
        .limit(size)
    )


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _write_shard(
    documents: Rows, shard_dir: str, dictionary: bytes, id_bytes: int, level: int
) -> Rows:
    """Write a task's documents to a new file and yield their index entries."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, zstd_dict, write_checksum=True, write_dict_id=False
    )
    shard = TaskContext.get().partitionId()
    filename = f"{shard:06d}-{uuid.uuid4().hex}.tokens"
    with create_file(f"{shard_dir}/{filename}") as file:
        offset, tokens_before = file.write(_build_header(dictionary)), 0
        for doc_id, ids in documents:
            n_bytes, n_tokens = (
                file.write(compressor.compress(ids)),
                len(ids) // id_bytes,
            )
            yield doc_id, shard, filename, offset, n_bytes, tokens_before, n_tokens
            offset, tokens_before = offset + n_bytes, tokens_before + n_tokens


def _read_frames(
    entries: Iterable[tuple], shard_dir: str, dictionary: bytes, read_ahead: int
) -> Iterator[tuple[int, int, bytes]]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _build_header(dictionary)
    for filename, frames in groupby(entries, itemgetter(0)):
        with open_file(f"{shard_dir}/{filename}") as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"{filename} wasn't written with this store's dictionary"
                )
            block, block_offset = b"", 0
            for _, offset, n_bytes, doc_id, start in frames:
                if not block_offset <= offset <= block_offset + len(block) - n_bytes:
                    block, block_offset = (
                        file.read_at(max(n_bytes, read_ahead), offset),
                        offset,
                    )
                pos = offset - block_offset
                yield doc_id, start, decompressor.decompress(block[pos : pos + n_bytes])
