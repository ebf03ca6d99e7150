"""Per-batch progress and outputs of a streaming job, kept under one state folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.ranking import running_max_before
from contentlake.session import attempt_id, list_names, read_text, write_text


HOUR = 3600 * 1_000_000


def hours_between(hours: list[int], low_micros: int, high_micros: int) -> list[int]:
    """The listed hour buckets that can hold a time in ``[low, high]`` (epoch micros)."""
    return [h for h in hours if h * HOUR <= high_micros and (h + 1) * HOUR > low_micros]


class Ledger:
    """State folder of a streaming job, written append-only.

    A batch's output ``name`` is written to ``<root>/<name>/batch_id=<b>/attempt=<a>`` and then
    committed by a marker ``<root>/<name>/_commits/<b>=<a>``; readers use, per batch, the newest
    committed attempt. ``<root>/progress/<b>=<a>`` holds the largest event time (epoch micros)
    seen up to and including batch ``b``. A replayed batch writes a new attempt, so nothing is
    ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = attempt_id()

    def _committed(self, folder: str) -> dict[int, str]:
        """Newest committed attempt per batch id among marker names ``<batch>=<attempt>``."""
        latest: dict[int, str] = {}
        for name in list_names(self.spark, folder):
            batch, _, attempt = name.partition("=")
            if batch.isdigit() and attempt:
                b = int(batch)
                if b not in latest or attempt > latest[b]:
                    latest[b] = attempt
        return latest

    def prior_max(self, batch_id: int) -> int | None:
        """Largest event time seen by batches before ``batch_id`` (``None`` if none)."""
        done = {b: a for b, a in self._committed(f"{self.root}/progress").items() if b < batch_id}
        if not done:
            return None
        last = max(done)
        text = read_text(self.spark, f"{self.root}/progress/{last}={done[last]}")
        return int(text) if text and text != "None" else None

    def record(self, batch_id: int, max_micros: int | None) -> None:
        write_text(self.spark, f"{self.root}/progress/{batch_id}={self.attempt}", str(max_micros))

    def write(self, name: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/batch_id={batch_id}/attempt={self.attempt}")
        write_text(self.spark, f"{self.root}/{name}/_commits/{batch_id}={self.attempt}", "")

    def _paths(self, name: str, before: int | None = None) -> list[str]:
        committed = self._committed(f"{self.root}/{name}/_commits")
        return [
            f"{self.root}/{name}/batch_id={b}/attempt={a}"
            for b, a in sorted(committed.items())
            if before is None or b < before
        ]

    def partition_values(self, name: str, column: str) -> list:
        """Distinct values of a partition column of an output, from folder names only."""
        import datetime as dt

        values = set()
        for path in self._paths(name):
            for part in list_names(self.spark, path):
                if part.startswith(f"{column}="):
                    values.add(part.split("=", 1)[1])
        if column == "day":
            return sorted(dt.date.fromisoformat(v) for v in values)
        return sorted(int(v) for v in values)

    def read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Committed batches of an output (optionally only those before ``before``).

        Outputs are partitioned by ``batch_id`` (and by any partition column they were written
        with); filters on those columns prune whole folders before any file is opened.
        """
        paths = self._paths(name, before)
        if not paths:
            return self.spark.createDataFrame([], f"{schema}, batch_id long")
        reader = self.spark.read.schema(f"{schema}, batch_id long, attempt string").option("basePath", f"{self.root}/{name}")
        return reader.parquet(*paths).drop("attempt")


def split_late(
    batch: DataFrame, order_col: str, ts_col: str, allowance_seconds: int, prior_max: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows within the allowance and rows more than it behind.

    A row is late when its event time is more than ``allowance_seconds`` behind the largest event
    time of all rows before it in ``order_col`` order, earlier batches included.
    """
    initial = None if prior_max is None else F.lit(prior_max)
    marked = running_max_before(batch, order_col, F.unix_micros(ts_col), initial=initial)
    late = F.coalesce(F.col("_prior") - F.col("_v") > F.lit(allowance_seconds * 1_000_000), F.lit(False))
    flagged = marked.withColumn("_late", late)
    cols = batch.columns
    return flagged.where(~F.col("_late")).select(*cols), flagged.where(F.col("_late")).select(*cols)


def batch_max(batch: DataFrame, ts_col: str, prior_max: int | None) -> int | None:
    """Largest event time after this batch (one scalar per batch to the driver)."""
    top = batch.agg(F.max(F.unix_micros(ts_col)).alias("m")).first()["m"]
    values = [v for v in (top, prior_max) if v is not None]
    return max(values) if values else None


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``: a folder of files, or one file (its folder, filtered)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def run_available(stream: DataFrame, handler, checkpoint: str, name: str):
    """Run ``handler`` over everything available now, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
