"""Round-trip tests for WARC archives. All records, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime
from itertools import repeat

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bidlens.llm.queries import warc_round_trip
from bidlens.llm.warc import WarcArchive, read_warc_chunks, resolve_records
from bidlens.llm.warc_format import WarcError, read_chunks, write_record
from tests.comparison import assert_same_rows
from tests.llm.corpora import pages, random_text, read_table_rows

FETCHED_AT = datetime(2024, 3, 12, tzinfo=UTC)
TEXT_WITH_WARC_HEADER = f"\r\n\r\nWARC/1.1\r\n{random_text(1, 500)}"
ROWS = [
    (1, "http://a.example/é x", TEXT_WITH_WARC_HEADER),
    (2, None, "b"),
    (2, None, "b"),
    (None, "u", "b"),
]

THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nX-Note: one\r\n two\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def chunks(spark, tmp_path_factory):
    archive = WarcArchive(spark, str(tmp_path_factory.mktemp("warc")), file_bytes=1)
    archive.write_pages(pages(spark, ROWS), FETCHED_AT, chunk_bytes=700)
    assert archive.files().count() == len(ROWS)
    return read_warc_chunks(archive.files(), chunk_bytes=1000)


def test_each_payload_is_stored_under_max_page_id(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "pages", "page_id", "html")
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads)}
    metadata = [
        ("response", None) if canonical_ids[p] == n else ("revisit", canonical_ids[p])
        for n, p in payloads
    ]
    expected = [
        (n, len(p), digest(p), *fields)
        for (n, p), fields in zip(payloads, metadata, strict=True)
    ]
    assert_same_rows(warc_round_trip(spark, corpus_dir), expected)


def test_chunks_include_cumulative_digest(chunks):
    rows = chunks.filter("headers['page-id'] = '1'").orderBy("chunk_number").collect()
    payload = b""
    for row in rows:
        payload += row.data
        assert len(row.data) <= 1000
        assert (row.bytes_so_far, row.digest_so_far) == (
            len(payload),
            f"sha1:{digest(payload)}",
        )
        assert row.is_last == (payload == TEXT_WITH_WARC_HEADER.encode())
    assert rows[-1].is_last
    assert rows[0].headers["warc-target-uri"] == "http://a.example/%C3%A9%20x"


def test_duplicate_rows_and_null_ids_become_revisits_of_same_response(chunks):
    records_df = resolve_records(chunks).select(
        "page_id", "record_type", "refers_to", "is_intact"
    )
    responses = [(page_id, "response", None, True) for page_id in (1, 2)]
    assert_same_rows(
        records_df, responses + [(n, "revisit", 2, True) for n in (2, None)]
    )


def test_write_chunks_accepts_any_order_but_rejects_missing_chunks(
    spark, chunks, tmp_path
):
    archive_copy = WarcArchive(spark, f"{tmp_path}/copy")
    archive_copy.write_chunks(chunks.orderBy(F.desc("chunk_number")))
    assert_same_rows(read_warc_chunks(archive_copy.files(), chunk_bytes=1000), chunks)
    with pytest.raises(PySparkException, match="in place of chunk 1"):
        WarcArchive(spark, f"{tmp_path}/gap").write_chunks(
            chunks.filter("chunk_number != 1")
        )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_third_party_warc_files(pack):
    rows = list(read_chunks(io.BytesIO(pack(THIRD_PARTY_WARC * 2)), chunk_bytes=3))
    assert [row[4] for row in rows] == [b"hel", b"lo"] * 2
    assert rows[0][2]["x-note"] == "one two"


@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC[:-6], THIRD_PARTY_WARC[:30], THIRD_PARTY_WARC + b"junk"],
)
def test_corrupt_file_raises_warc_error(damaged):
    with pytest.raises(WarcError):
        list(read_chunks(io.BytesIO(damaged), chunk_bytes=3))


def test_large_record_is_streamed_with_bounded_memory():
    buffer, chunk = io.BytesIO(), bytes(2**16)
    tracemalloc.start()
    headers = {"warc-record-id": "<x>", "content-length": str(2**26)}
    write_record(buffer, headers, repeat(chunk, 1024), 1)
    buffer.seek(0)
    chunk_count = sum(1 for _ in read_chunks(buffer, len(chunk)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert chunk_count == 1024
    assert peak_bytes < 2**21


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write_pages(pages(spark, []), FETCHED_AT)
    assert resolve_records(read_warc_chunks(archive.files())).collect() == []
