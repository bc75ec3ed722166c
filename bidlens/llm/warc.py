"""Read and write WARC archives as a chunk table whose row size doesn't grow with record size.

The table has one row per chunk of a record's payload, or a single row for an empty payload:

- ``record_id`` and the zero-based ``chunk_number`` identify the row.
- ``headers`` maps lowercase names to the record's WARC fields, and ``http_head`` holds the bytes
  that precede the payload in the record block.
- ``data`` holds the chunk's bytes.

The reader adds ``is_last``, plus ``bytes_so_far`` and ``digest_so_far``, the running payload length
and digest through the end of the chunk. In a record's last row they cover the whole payload.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm.frames import (
    KEY_COLUMNS,
    join_skewed_groups,
    row_key,
    stage,
    sanitize_text,
)
from bidlens.llm.tasks import Rows, create_file, map_rows, open_file
from bidlens.llm.warc_format import WarcError, format_digest, read_chunks, write_record
from bidlens.sources.filesystem import exists, qualify_path
from bidlens.sources.workspace import stage_scope

CHUNK_BYTES = 2**16
PAGE_ID_FIELD = "page-id"

_CHUNK_COLUMNS = ["record_id", "chunk_number", "headers", "http_head", "data"]
_READ_CHUNKS_SCHEMA = (
    "record_id string, chunk_number long, headers map<string, string>, http_head binary, "
    "data binary, bytes_so_far long, digest_so_far string, is_last boolean"
)
_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


class WarcArchive:
    """A directory of ``.warc.gz`` files, with a Parquet manifest listing the committed files.

    Each task attempt writes its own files, and only the attempt that Spark commits is added to the
    manifest, so executor loss can't duplicate records. Files roll over on reaching ``file_bytes``.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_bytes: int = 2**28, level: int = 1
    ):
        self._spark = spark
        self.path = qualify_path(spark, path)
        self._settings = f"{self.path}/files", file_bytes, level

    def write_pages(
        self,
        pages: DataFrame,
        fetched_at: datetime,
        min_revisit_bytes: int = 0,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> None:
        """Write a record for each row of ``pages``, with its UTF-8 encoded HTML as the payload.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
        written as a response, and the others as revisit records that refer to it. Null ids rank
        lowest, and only one of a set of duplicate rows becomes the response. Null HTML becomes an
        empty payload, a null URL becomes ``about:blank``, and URL characters that aren't allowed in
        a header are percent-encoded.
        """
        date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        settings = self._settings

        def write(records: Rows) -> Rows:
            chunks = (
                _generate_page_chunks(*record, date, chunk_bytes) for record in records
            )
            return _write_files(chain.from_iterable(chunks), *settings)

        self._commit(
            map_rows(
                _build_page_records(pages, min_revisit_bytes), write, _MANIFEST_SCHEMA
            )
        )

    def write_chunks(self, chunks: DataFrame) -> None:
        """Write a possibly unsorted chunk table. Missing or duplicate chunks raise `WarcError`."""
        settings = self._settings
        partitioned_df = chunks.select(*_CHUNK_COLUMNS).repartition("record_id")
        sorted_df = partitioned_df.sortWithinPartitions("record_id", "chunk_number")
        self._commit(
            map_rows(
                sorted_df, lambda rows: _write_files(rows, *settings), _MANIFEST_SCHEMA
            )
        )

    def files(self) -> DataFrame:
        """Return the ``path``, ``n_records`` and ``n_bytes`` of each committed file.

        Directories written by other tools have no manifest. In that case, all ``.warc`` and
        ``.warc.gz`` files are listed recursively, with a null ``n_records``.
        """
        if not exists(self._spark, f"{self.path}/manifest"):
            options = {
                "recursiveFileLookup": True,
                "pathGlobFilter": "*.{warc,warc.gz}",
            }
            files_df = self._spark.read.load(self.path, "binaryFile", **options)
            return files_df.selectExpr(
                "path", "bigint(null) AS n_records", "length AS n_bytes"
            )
        manifest = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.path}/manifest"
        )
        path = F.concat(F.lit(f"{self.path}/files/"), "file").alias("path")
        return manifest.select(path, "n_records", "n_bytes")

    def _commit(self, manifest: DataFrame) -> None:
        manifest.write.parquet(f"{self.path}/manifest")


def read_warc_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC files at the URIs in the ``path`` column into a chunk table.

    Accepts files from any WARC writer, such as those listed by Spark's ``binaryFile`` source. A
    corrupt file fails the job rather than silently producing partial results.
    """

    def read(rows: Rows) -> Rows:
        for (path,) in rows:
            with open_file(path) as file:
                yield from read_chunks(file, chunk_bytes)

    paths = files.select("path").repartitionByRange(max(files.count(), 1), "path")
    return map_rows(paths, read, _READ_CHUNKS_SCHEMA)


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with ``payload_bytes`` and ``payload_digest`` computed on read.

    A revisit record takes these values from the record it refers to, along with that record's page
    id as ``refers_to``; all are null if that record isn't in the table. ``is_intact`` indicates
    whether the computed digest matches the one in the record's headers.
    """
    headers = F.col("headers")
    records = stage(
        chunks.filter("is_last").select(
            "record_id",
            headers[PAGE_ID_FIELD].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-type"].alias("record_type"),
            headers["warc-refers-to"].alias("target"),
            headers["warc-payload-digest"].alias("stated_digest"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop(*payload_cols)
    non_revisits = records.filter(~is_revisit)
    targets = non_revisits.selectExpr(
        "record_id AS target", "page_id AS refers_to", *payload_cols
    )
    lookup = (
        revisits.groupBy("target")
        .count()
        .join(targets.dropDuplicates(["target"]), "target")
    )
    resolved = join_skewed_groups(
        revisits, lookup, ["target"], "count", ["record_id"]
    ).drop("count")
    all_records = non_revisits.unionByName(resolved, allowMissingColumns=True)
    is_intact = F.expr("payload_digest = stated_digest")
    return all_records.withColumn("is_intact", is_intact).drop(
        "target", "stated_digest"
    )


def _build_page_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its record key and, for a revisit, the key of the original response.

    Duplicate payloads are detected by hash. The payloads themselves are then shuffled by page, so
    that a heavily duplicated payload doesn't skew a single partition.
    """
    keyed_pages = pages.select(
        *row_key("page_id", ("url", "html")),
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    with stage_scope() as outer_scope:
        eligible = keyed_pages.filter(F.length("payload") >= min_revisit_bytes)
        hashes = stage(
            eligible.select(
                *KEY_COLUMNS, "page_id", F.unhex(F.sha2("payload", 256)).alias("hash")
            )
        )
        original = F.max(F.struct("page_id", *KEY_COLUMNS)).alias("original")
        groups = (
            hashes.groupBy("hash")
            .agg(original, F.count("*").alias("n"))
            .filter("n > 1")
        )
        duplicates = join_skewed_groups(
            hashes, groups, ["hash"], "n", KEY_COLUMNS
        ).filter("n > 1")
        originals = stage(
            duplicates.select(*KEY_COLUMNS, "original").distinct(), outer_scope
        )

    def build_key(prefix: str, row_number: Column) -> Column:
        return F.concat_ws(
            "/", *(f"{prefix}{column}" for column in KEY_COLUMNS), row_number
        )

    key = build_key(
        "", F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy(*KEY_COLUMNS))
    )
    records = keyed_pages.join(originals, KEY_COLUMNS, "left").withColumn("name", key)
    response_key = F.when(
        F.isnotnull("original"),
        F.nullif(build_key("original.", F.lit(1)), F.col("name")),
    )
    return records.select(
        "name", response_key.alias("response"), "page_id", "url", "payload"
    )


def _generate_page_chunks(
    record_key: str,
    response_key: str | None,
    page_id: int | None,
    url: str,
    payload: bytes,
    date: str,
    chunk_bytes: int,
) -> Rows:
    """Yield the chunk rows of a page's record. Chunks are zero-copy views of the payload."""
    http_head = _HTTP_HEAD.format(len(payload)).encode()
    body = memoryview(b"" if response_key else payload)
    headers = {
        "warc-type": "revisit" if response_key else "response",
        "warc-record-id": _record_id(record_key),
        "warc-date": date,
        "warc-target-uri": quote(url, safe=punctuation) or "about:blank",
        "warc-payload-digest": format_digest(hashlib.sha1(payload).digest()),
        "content-type": "application/http; msgtype=response",
        "content-length": str(len(http_head) + len(body)),
    }
    if response_key:
        headers |= {
            "warc-profile": _REVISIT_PROFILE,
            "warc-refers-to": _record_id(response_key),
        }
    if page_id is not None:
        headers[PAGE_ID_FIELD] = str(page_id)
    for index, pos in enumerate(range(0, max(len(body), 1), chunk_bytes)):
        yield headers["warc-record-id"], index, headers, http_head, body[
            pos : pos + chunk_bytes
        ]


def _record_id(record_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _write_files(chunks: Rows, output_dir: str, file_bytes: int, level: int) -> Rows:
    """Stream chunks, grouped by record and in order, to new files and yield their manifest rows."""
    records = (rows for _, rows in groupby(chunks, itemgetter(0)))
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with create_file(f"{output_dir}/{filename}") as file:
            for rows in chain([first_record], records):
                first_chunk = _, _, headers, http_head, _ = next(rows)
                block = chain([http_head], _iter_payload(chain([first_chunk], rows)))
                write_record(file, dict(headers), block, level)
                n_records += 1
                if (n_bytes := file.tell()) >= file_bytes:
                    break
        yield filename, n_records, n_bytes


def _iter_payload(chunks: Rows) -> Iterator[bytes]:
    for expected, (record_id, chunk_number, _, _, data) in enumerate(chunks):
        if chunk_number != expected:
            raise WarcError(
                f"{record_id} has chunk {chunk_number} in place of chunk {expected}"
            )
        yield data
