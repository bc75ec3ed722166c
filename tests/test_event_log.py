"""Tests for the event log shared by ingestion, merge and compaction.

An interrupted job must not lose or duplicate events.
"""

from datetime import timedelta
from itertools import count

import pytest

from bidlens.functions.times import HOUR_MS
from bidlens.schema import LOG_SCHEMA
from bidlens.sources import commits
from bidlens.sources.event_log import (
    compact_event_log,
    read_event_log,
    scan_recent_days,
    write_event_log,
)
from tests.builders import DAY, NOON_MS, event, frame, message
from tests.comparison import assert_same_rows

NEXT_DAY = DAY + timedelta(1)


def messages(*session_ids, delay_ms=0):
    """Build one message per session ID, alternating between two hourly partitions by ID parity.

    The session ID is also used as the winning bid.
    """
    timestamps_ms = {n: NOON_MS + delay_ms + n % 2 * HOUR_MS for n in session_ids}
    return [
        message(n, event(sessionId=n, winBid=n, eventTimestamp=timestamps_ms[n]))
        for n in session_ids
    ]


def inject_move_failure(monkeypatch, fail_at):
    """Patch `commits.move` to raise instead of moving the file on call `fail_at` (zero-based)."""
    call_counter = count()
    original_move = commits.move

    def failing_move(*args):
        if next(call_counter) == fail_at:
            raise OSError("stopped")
        original_move(*args)

    monkeypatch.setattr(commits, "move", failing_move)


@pytest.fixture
def log_dir(tmp_path):
    return f"{tmp_path}/log"


@pytest.mark.usefixtures("unmerged_partitions")
def test_large_partition_is_compacted_into_multiple_files(spark, log_dir, tmp_path):
    events = [event(sessionId=n % 50) for n in range(100)]
    for _ in range(4):
        write_event_log(frame(spark, events, LOG_SCHEMA), log_dir)
    file_size = next(tmp_path.glob("log/*/*/part-*")).stat().st_size
    compact_event_log(spark, log_dir, NEXT_DAY, file_bytes=file_size * 8 // 5)
    assert len(list(tmp_path.glob("log/day=*/*/part-*"))) == 2
    assert_same_rows(
        read_event_log(spark, log_dir), frame(spark, events * 4, LOG_SCHEMA)
    )
