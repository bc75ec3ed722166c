"""Helpers for measuring the shuffle files written by a local-mode Spark session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def shuffle_files(spark: SparkSession) -> dict[str, int]:
    """Return the size in bytes of each shuffle file, keyed by file name."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_manager.localDirsString():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name] = path.stat().st_size
    return sizes


def shuffled_bytes(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the shuffle bytes written while building and materializing a DataFrame.

    Spark's ContextCleaner may delete files soon after use, so poll for them while the job runs.
    """
    baseline, seen = shuffle_files(spark), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            lambda: build_df().write.format("noop").mode("overwrite").save()
        )
        while wait([future], timeout=0.1).not_done:
            seen |= shuffle_files(spark)
        future.result()
    return sum(
        size
        for name, size in (seen | shuffle_files(spark)).items()
        if name not in baseline
    )
