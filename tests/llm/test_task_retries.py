"""Tests that writers produce complete output when Spark retries a task that crashed mid-write."""

import subprocess
import sys
from pathlib import Path

# Task retries require a different Spark master URL, so this script runs in a separate process.
TASK_FAILURE_SCRIPT = """
import contextlib, os, sys
from pyspark import TaskContext
from bidlens.llm import queries, tasks, token_store, warc
from bidlens.session import build_session

create_file = tasks.create_file

@contextlib.contextmanager
def dying_file(uri):
    with create_file(uri) as file:
        yield file
        if TaskContext.get().attemptNumber() == 0:
            file.flush()
            os._exit(1)

spark = build_session("local[2,2]", {"spark.sql.shuffle.partitions": "2"})
spark.sparkContext.setLogLevel("OFF")
for module, query in ((token_store, queries.token_ids), (warc, queries.warc_round_trip)):
    undisturbed = sorted(query(spark, sys.argv[1]).collect())
    module.create_file = dying_file
    assert sorted(query(spark, sys.argv[1]).collect()) == undisturbed != []
"""


def test_failed_task_attempt_does_not_affect_output(small_dir):
    command = [sys.executable, "-c", TASK_FAILURE_SCRIPT, small_dir]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
