"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import threading
import weakref
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bidlens.sources.files import read_parquet, materialize_parquet
from bidlens.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "stage_scope", default=None
)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = threading.Lock()
_CLEANUP_BLOCKS: Counter[SparkSession] = Counter()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir(), "session").path)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the checkpoint directory, deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back to truncate lineage.

    Unlike an RDD checkpoint, the table is compressed and supports column pruning. It is deleted
    when the enclosing `stage_scope` exits, or on application exit if there is no such scope.
    """
    return _materialize_in_scope(rows, _SCOPE.get())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint iterative state to the shared directory to truncate its lineage.

    If enabled, Spark's checkpoint cleaner deletes the files once the result is unreferenced.
    """
    checkpoint_dir = get_checkpoint_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def stage_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables written by `materialize` in this context and delete them on exit.

    Yields a function like `materialize` for results that must outlive the context.
    """
    outer_scope, temp_dirs = _SCOPE.get(), []
    token = _SCOPE.set(temp_dirs)
    try:
        yield lambda rows: _materialize_in_scope(rows, outer_scope)
    finally:
        _SCOPE.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def loop_store() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` for the packed numeric state of an iterative job.

    Each call deletes earlier tables whose returned DataFrame is no longer referenced, so disk
    usage does not grow with the number of iterations. Remaining tables are deleted on context exit.
    """
    temp_dirs = set()
    in_use = weakref.WeakValueDictionary()

    def materialize_state(rows: DataFrame) -> DataFrame:
        for unused_dir in temp_dirs - set(in_use):
            unused_dir.remove()
            temp_dirs.remove(unused_dir)
        spark = rows.sparkSession
        temp_dirs.add(
            temp_dir := TemporaryFolder(spark, get_checkpoint_dir(spark), "loop")
        )
        rows.write.parquet(f"{temp_dir.path}/rows", compression="none")
        materialized = in_use[temp_dir] = read_parquet(
            spark, f"{temp_dir.path}/rows", rows.schema
        )
        return materialized

    try:
        yield materialize_state
    finally:
        for temp_dir in temp_dirs:
            temp_dir.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query for the duration of the context.

    Otherwise cleanup waits for garbage collection, and an iterative job can fill the disk first.
    The setting is session-wide, so it is restored when the last concurrent context exits.
    """
    with _CLEANUP_LOCK:
        is_managed = (
            spark in _CLEANUP_BLOCKS
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
        )
        if is_managed:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            _CLEANUP_BLOCKS[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _CLEANUP_LOCK:
                _CLEANUP_BLOCKS[spark] -= 1
                if not _CLEANUP_BLOCKS[spark]:
                    del _CLEANUP_BLOCKS[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_in_scope(
    rows: DataFrame, scope: list[TemporaryFolder] | None
) -> DataFrame:
    temp_dir = TemporaryFolder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession), "stage"
    )
    if scope is not None:
        scope.append(temp_dir)
    return materialize_parquet(rows, f"{temp_dir.path}/rows")
