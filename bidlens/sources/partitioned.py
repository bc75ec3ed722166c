"""Partitioned Parquet tables with idempotent write operations for incremental jobs."""

import math
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate, count, pairwise
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlens.functions.columns import fractional_columns
from bidlens.functions.hashing import seeded_hash
from bidlens.operators.joins import prefilter_stored_rows
from bidlens.schema import LONG, TEXT, extend_schema, struct_of
from bidlens.sources.commits import CommitLog
from bidlens.sources.files import append_parquet, small_table
from bidlens.sources.filesystem import glob

TARGET_FILE_BYTES = 128 * 2**20

# Target number of rows for each task to deduplicate, sort and write in a large load.
ROWS_PER_TASK = 200_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MINUTE = "_minute"
_TASK = "_task"
_MAX_FILTER_RANGES = 100


class PartitionStats(NamedTuple):
    """A DataFrame's row count per table partition and the minute ranges it covers."""

    partitions: dict[str, int]
    minutes: list[tuple[int, int]]

    @property
    def rows(self) -> int:
        """Total row count across all partitions."""
        return sum(self.partitions.values())


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by date or time columns that supports one writer at a time.

    Partitions are identified by directory name, such as ``eventDay=2024-03-11``. Time-based
    partitioning bounds their number, so the names are safe to collect to the driver.

    ``minute`` is a SQL expression for a row's minute index. Files store and are sorted by this
    value, so lookups can skip the files and Parquet pages for other minutes.

    Large loads are distributed across tasks by partition and the ``together`` columns (all columns
    by default). Adjacent rows that share these values stay adjacent and compress much better.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    minute: str | None = None
    together: tuple[str, ...] = ()

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> "PartitionedTable":
        """Infer an existing table's schema and partitioning, for reading and compaction."""
        df = spark.read.option("mergeSchema", True).parquet(path)
        depth = next(
            n for n in count(1) if not glob(spark, path, "/".join(["*=*"] * (n + 1)))
        )
        partition_dirs = df.inputFiles()[0].split("/")[-depth - 1 : -1]
        partition_by = tuple(
            directory.partition("=")[0] for directory in partition_dirs
        )
        minute_sql = _MINUTE if _MINUTE in df.columns else None
        return cls(spark, path, df.drop(_MINUTE).schema, partition_by, minute_sql)

    def partition_name(self, *values: object) -> str:
        """Return the relative directory path for the given partition column values."""
        return "/".join(
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(self.partition_by, values, strict=True)
        )

    def partitions(self) -> list[str]:
        """List the table's existing partitions."""
        return glob(
            self.spark, self.path, "/".join(f"{c}=*" for c in self.partition_by)
        )

    def extent(self, df: DataFrame) -> PartitionStats:
        """Compute row counts per partition, and minute ranges from each hour's min and max."""
        minute = F.expr(self.minute or "bigint(NULL)")
        partition_cols = (F.col(name).cast("string") for name in self.partition_by)
        by_hour = df.groupBy(*partition_cols, F.floor(minute / 60))
        row_counts, minute_ranges = defaultdict(int), []
        hourly_stats = by_hour.agg(F.count("*"), F.min(minute), F.max(minute))
        for *values, _, row_count, min_minute, max_minute in hourly_stats.collect():
            row_counts[self.partition_name(*values)] += row_count
            if min_minute is not None:
                minute_ranges.append((min_minute, max_minute))
        return PartitionStats(dict(row_counts), _coalesce_ranges(minute_ranges))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the full table or only the given partitions, skipping any that do not exist."""
        return self._scan(partitions).select(self.schema.names)

    def read_near(self, stats: PartitionStats) -> DataFrame:
        """Read the partitions and minute ranges in ``stats``. May return additional rows."""
        range_filters = (
            f"({_MINUTE} >= {lo} AND {_MINUTE} <= {hi})" for lo, hi in stats.minutes
        )
        predicate = (
            " OR ".join([f"{_MINUTE} IS NULL", *range_filters])
            if self.minute
            else "true"
        )
        return self._scan(stats.partitions).filter(predicate).select(self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files without modifying existing ones."""
        append_parquet(self._writer(df), self.path)

    def append_once(self, df: DataFrame, batch_name: str) -> None:
        """Append ``df`` once per ``batch_name``. A retry only completes an interrupted append."""
        self._commits.add_once(batch_name, self._writer(df).parquet)

    def replace_partitions(
        self, df: DataFrame, stats: PartitionStats | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df``.

        Pass ``stats`` covering at least these rows to limit how many rows each task sorts.
        """
        repartitioned = self._dealt(df, stats) if stats else df
        writer = self._writer(repartitioned).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def missing(self, df: DataFrame, stats: PartitionStats) -> DataFrame:
        """Return the distinct rows of ``df`` that are not in the table, using null-safe equality.

        ``stats`` is the result of calling `extent` on ``df``.
        """
        return self._missing(df, stats).drop(_TASK)

    def insert_missing(self, df: DataFrame) -> None:
        """Append the distinct rows not already in the table. Reads ``df`` up to three times.

        This is idempotent: a retry inserts only the rows that an interrupted call did not write.
        """
        if (stats := self.extent(df)).rows:
            self.append(self._missing(df, stats))

    def file_sizes(self, partitions: Collection[str]) -> dict[str, dict[str, int]]:
        """Return each data file's size in bytes, by partition. The partitions must exist."""
        sizes = defaultdict(dict)
        if partitions:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            files = reader.load([f"{self.path}/{name}" for name in partitions])
            for file, size in files.select(self._relative("path"), "length").collect():
                sizes[dirname(file)][file] = size
        return dict(sizes)

    def compact(
        self, partitions: Collection[str], file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact the given partitions that have more files than needed at ``file_bytes`` per file.

        Data is unchanged, and `read` returns each row exactly once even if the job is interrupted.
        Concurrent appends are safe. Replaced files are archived; see `CommitLog.swap`.
        """
        self._commits.finish_swaps()
        sizes = self.file_sizes(partitions)
        target_counts = {
            name: math.ceil(sum(sizes[name].values()) / file_bytes) for name in sizes
        }
        to_compact = {
            name: n for name, n in target_counts.items() if len(sizes[name]) > n
        }
        if not to_compact:
            return
        files = [file for name in to_compact for file in sizes[name]]
        targets = small_table(
            self.spark, to_compact.items(), struct_of(_folder=TEXT, _files=LONG)
        )
        partition_dir = F.substring_index(
            self._relative("_metadata.file_path"), "/", self._depth
        )
        salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        df = self._open(files).withColumns({"_folder": partition_dir, "_draw": salt})
        joined = df.join(F.broadcast(targets), "_folder")
        shuffled = joined.repartition("_folder", F.pmod("_draw", "_files"))
        self._commits.swap(
            files, self._sorted_writer(shuffled[self._stored_schema.names]).parquet
        )
        # Compaction reduces total size, so a multi-file partition may now fit in even fewer files.
        self.compact([name for name, n in to_compact.items() if n > 1], file_bytes)

    @property
    def _depth(self) -> int:
        return len(self.partition_by)

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, self.path, self._depth)

    @property
    def _stored_schema(self) -> StructType:
        return (
            extend_schema(self.schema, **{_MINUTE: LONG})
            if self.minute
            else self.schema
        )

    def _relative(self, path_col: str) -> Column:
        return F.substring_index(path_col, "/", -self._depth - 1)

    def _open(self, relative_paths: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{path}" for path in relative_paths))

    def _scan(self, partitions: Collection[str] | None) -> DataFrame:
        selected = [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]
        if not selected:
            return small_table(self.spark, [], self._stored_schema)
        df = self._open(selected)
        if excluded := self._commits.doubled_files():
            file_path = F.substring_index(
                "_metadata.file_path", "/", -excluded[0].count("/") - 1
            )
            df = df.filter(~file_path.isin(excluded))
        return df

    def _missing(self, df: DataFrame, stats: PartitionStats) -> DataFrame:
        flagged = df.selectExpr("*", "true AS _new")
        if stats.partitions.keys() & self.partitions():
            existing = prefilter_stored_rows(
                self.read_near(stats).select(df.columns), df, stats.rows
            )
            flagged = flagged.union(existing.selectExpr("*", "false AS _new"))
        # A single aggregation deduplicates the input and drops rows already in the table.
        shuffled = self._dealt(flagged, stats)
        deduped = shuffled.groupBy(shuffled.drop("_new").columns).agg(
            F.expr("every(_new) AS _new")
        )
        return deduped.filter("_new").drop("_new")

    def _dealt(self, df: DataFrame, stats: PartitionStats) -> DataFrame:
        """Repartition a large load by a new task ID column that co-locates duplicate rows.

        Tasks are sized by row count because shuffle size is a poor estimate of in-memory size.
        """
        if stats.rows <= ROWS_PER_TASK:
            return df
        task_counts = [math.ceil(n / ROWS_PER_TASK) for n in stats.partitions.values()]
        id_ranges = zip(
            stats.partitions, task_counts, accumulate(task_counts), strict=True
        )
        lookup = small_table(
            self.spark, id_ranges, struct_of(_folder=TEXT, _tasks=LONG, _end=LONG)
        )
        segments = (
            f"'{c}=' || nvl(string({c}), '{_NULL_PARTITION}')"
            for c in self.partition_by
        )
        partition_dir = F.concat_ws("/", *map(F.expr, segments))
        # Equal floating-point values can have different bit patterns, so don't hash them.
        hash_cols = set(df.columns) - set(fractional_columns(df.schema))
        salt = seeded_hash(
            sorted(hash_cols & set(self.together or self.schema.names)), 0, "task"
        )
        task = F.nvl(F.col("_end") - 1 - F.pmod(salt, "_tasks"), F.lit(0)).cast("int")
        joined = df.join(F.broadcast(lookup), partition_dir == F.col("_folder"), "left")
        return joined.select(*df.columns, task.alias(_TASK)).repartitionById(
            sum(task_counts), _TASK
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer that limits files per partition but splits large ones across tasks."""
        if _TASK in df.columns:
            return self._sorted_writer(df.drop(_TASK))
        return self._sorted_writer(df.hint("rebalance", *self.partition_by))

    def _sorted_writer(self, df: DataFrame) -> DataFrameWriter:
        if self.minute:
            with_minute = df.withColumn(_MINUTE, F.expr(self.minute).cast("long"))
            df = with_minute.sortWithinPartitions(*self.partition_by, _MINUTE)
        return df.write.partitionBy(*self.partition_by)


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most `_MAX_FILTER_RANGES`, preserving only the widest gaps."""
    starts = sorted(start for start, _ in ranges)
    ends = sorted(end for _, end in ranges)
    gaps = sorted((starts[i] - ends[i - 1], i) for i in range(1, len(ranges)))
    split_points = sorted(i for gap, i in gaps[1 - _MAX_FILTER_RANGES :] if gap > 1)
    return [
        (starts[i], ends[j - 1])
        for i, j in pairwise([0, *split_points, len(ranges)])
        if j
    ]
