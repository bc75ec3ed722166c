"""File and directory utilities that use the Hadoop FileSystem API to support any storage URI."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern`` under ``root``, relative to ``root``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{root}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating parent directories as needed. Fails if ``target`` exists."""
    (fs, src), (_, dst) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Can't move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class TemporaryFolder:
    """A temporary directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent.rstrip('/')}/bidlens-{purpose}-{uuid.uuid4().hex}"
        self._filesystem, self._location = _get_filesystem_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def keep(self) -> None:
        """Cancel deletion of the directory on application exit."""
        self._filesystem.cancelDeleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._filesystem.delete(self._location, True)
        self.keep()


class JobProgress:
    """Tracks completed job steps with marker files so that a rerun can skip them."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self._spark = spark
        self._folder = f"{job_dir}/_finished"

    def finished(self) -> set[str]:
        """Return the names of the completed steps."""
        return set(glob(self._spark, self._folder, "*"))

    def record(self, step: str) -> None:
        """Mark a step as completed. Call this only after its output is fully written."""
        touch(self._spark, f"{self._folder}/{step}")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
