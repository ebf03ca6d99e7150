"""The compact state of a streaming job: what it must remember after each micro-batch, and nothing more.

Every micro-batch reads the state that the one before it left and writes its own, next to what became final
with it. So a batch opens the same few folders however long the job has been running. Each attempt at a
batch has a folder of its own, and counts once a marker says that it is complete; a replayed batch makes a
new attempt from the same earlier state, and nothing is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contentlake.session import attempt_id, list_names, read_text, write_text
from contentlake.streaming.ledger import batch_max, read_stream, run_available, split_late

_DONE = "_done-"

#: Makes the tables of the next state, and final rows, from the earlier state, the new rows and the latest event time.
Step = Callable[["State", DataFrame, int], dict[str, DataFrame]]


class State:
    """The tables that one complete batch left, or empty ones before the first batch."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark, self.folder = spark, folder
        text = read_text(spark, f"{folder}/progress") if folder else None
        self.latest = int(text) if text else None

    def read(self, name: str, schema: str) -> DataFrame:
        if self.folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def _complete_attempt(spark: SparkSession, batch_dir: str) -> str | None:
    done = sorted(name for name in list_names(spark, batch_dir) if name.startswith(_DONE))
    return f"{batch_dir}/{done[-1][len(_DONE):]}" if done else None


def state_before(spark: SparkSession, root: str, batch_id: int) -> State:
    """The state that the last batch before ``batch_id`` left."""
    for earlier in range(batch_id - 1, -1, -1):  # normally the first one tried
        folder = _complete_attempt(spark, f"{root}/batches/{earlier:010d}")
        if folder:
            return State(spark, folder)
    return State(spark, None)


def last_state(spark: SparkSession, root: str) -> State:
    return state_before(spark, root, max((int(name) for name in list_names(spark, f"{root}/batches")), default=-1) + 1)


def read_all(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows of an output of all complete batches."""
    attempts = [_complete_attempt(spark, f"{root}/batches/{batch}") for batch in sorted(list_names(spark, f"{root}/batches"))]
    paths = [f"{folder}/{name}" for folder in attempts if folder]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_with_state(
    spark: SparkSession, source: str, schema, root: str, name: str, allowance_seconds: int, step: Step, files_per_batch: int | None = None
) -> None:
    """Run ``step`` on everything available now, resuming after the last complete batch.

    Rows more than ``allowance_seconds`` behind the log's progress are written to ``dropped`` instead. ``step`` gets the
    earlier state, the other rows, and the latest event time so far in microseconds.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = state_before(spark, root, batch_id)
        folder = f"{root}/batches/{batch_id:010d}/{attempt_id()}"
        unique = batch.dropDuplicates(["seq"]).persist()
        try:
            latest = batch_max(unique, "ts", before.latest)
            if latest is None:
                return
            kept, late = split_late(unique, "seq", "ts", allowance_seconds, before.latest)
            for table, rows in {**step(before, kept, latest), "dropped": late}.items():
                rows.write.mode("errorifexists").parquet(f"{folder}/{table}")
            write_text(spark, f"{folder}/progress", str(latest))
            write_text(spark, f"{root}/batches/{batch_id:010d}/{_DONE}{folder.rpartition('/')[2]}", "")
        finally:
            unique.unpersist()

    run_available(read_stream(spark, source, schema, files_per_batch), handle, f"{root}/checkpoint", name)

