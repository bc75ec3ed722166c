"""Helpers for Python code in Spark tasks: size-bounded Arrow batches and shared storage I/O."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[tuple]

_BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes and yields plain tuples.

    Text lengths vary too much to batch by row count, so input and output are batched by bytes.
    As a side effect, this sets the session's Arrow batch byte limit if it isn't already set.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def release_memory() -> None:
    """Release unused memory to the OS so that reused workers don't stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_by_bytes(rows: Iterable[tuple], batch_bytes: int) -> Iterator[list[tuple]]:
    """Yield batches of consecutive rows, flushing each once it reaches about ``batch_bytes``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(
            getattr(value, "nbytes", 0) or sys.getsizeof(value) for value in row
        )
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_bytes(rows, _BATCH_BYTES):
        yield pa.record_batch(list(zip(*batch, strict=True)), schema=schema)
