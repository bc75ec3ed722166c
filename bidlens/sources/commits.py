"""Commit protocol for adding and replacing partition files without exposing duplicate rows.

Readers and writers follow one rule: a file is visible once it is in its partition directory.
Files are staged in a hidden directory of the table and moved into place only after a commit record
marks them complete, so a retry can finish the moves. While a swap of old files for new ones is
pending, its record also tells readers which of the two sets to skip.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import SparkSession

from bidlens.sources.filesystem import (
    TemporaryFolder,
    exists,
    glob,
    move,
    read_text,
    write_text,
)


@dataclass(frozen=True)
class CommitLog:
    """Commit log for the table at ``path``, which has ``depth`` partition levels."""

    spark: SparkSession
    path: str
    depth: int

    def add_once(self, batch_name: str, write_fn: Callable[[str], None]) -> None:
        """Commit the files staged by ``write_fn``, at most once per ``batch_name``."""
        record_path = f"{self.path}/_batches/{batch_name}"
        staging = None
        if not exists(self.spark, record_path):
            staging = TemporaryFolder(self.spark, f"{self.path}/_staging", "batch")
            write_fn(f"{staging.path}/files")
            staging.keep()
            write_text(self.spark, record_path, basename(staging.path))
        self._move_in(
            f"{self.path}/_staging/{read_text(self.spark, record_path)}/files"
        )
        if staging:
            staging.remove()

    def swap(self, old_files: Collection[str], write_fn: Callable[[str], None]) -> None:
        """Replace ``old_files`` with the output of ``write_fn``, which must contain the same rows.

        The old files are not deleted. They are archived under ``_swaps``, which readers ignore.
        """
        staging = TemporaryFolder(self.spark, f"{self.path}/_swaps", "swap")
        write_fn(f"{staging.path}/new")
        staging.keep()
        plan = {
            "old": sorted(old_files),
            "new": self._files_under(f"{staging.path}/new"),
        }
        record_path = f"{self.path}/_unfinished/{basename(staging.path)}"
        write_text(self.spark, record_path, json.dumps(plan))
        self.finish_swaps()

    def finish_swaps(self) -> None:
        """Complete the remaining file moves of every pending swap."""
        for swap_id, plan in self._unfinished().items():
            swap_dir = f"{self.path}/_swaps/{swap_id}"
            self._move_in(f"{swap_dir}/new")
            for file in plan["old"]:
                if exists(self.spark, f"{self.path}/{file}"):
                    move(self.spark, f"{self.path}/{file}", f"{swap_dir}/old/{file}")
            move(
                self.spark,
                f"{self.path}/_unfinished/{swap_id}",
                f"{swap_dir}/plan.json",
            )

    def doubled_files(self) -> list[str]:
        """List the files that readers must skip to avoid duplicates during pending swaps.

        A partition's new files are skipped until all are in place, then its old files are skipped.
        """
        excluded = []
        for plan in self._unfinished().values():
            missing = (
                f for f in plan["new"] if not exists(self.spark, f"{self.path}/{f}")
            )
            pending_partitions = set(map(dirname, missing))
            excluded += [f for f in plan["new"] if dirname(f) in pending_partitions]
            excluded += [f for f in plan["old"] if dirname(f) not in pending_partitions]
        return excluded

    def _unfinished(self) -> dict[str, dict[str, list[str]]]:
        pending_dir = f"{self.path}/_unfinished"
        names = glob(self.spark, pending_dir, "bidlens-*")
        return {
            name: json.loads(read_text(self.spark, f"{pending_dir}/{name}"))
            for name in names
        }

    def _files_under(self, directory: str) -> list[str]:
        return glob(self.spark, directory, "*=*/" * self.depth + "part-*")

    def _move_in(self, staging_dir: str) -> None:
        for file in self._files_under(staging_dir):
            move(self.spark, f"{staging_dir}/{file}", f"{self.path}/{file}")
