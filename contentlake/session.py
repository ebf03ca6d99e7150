"""Session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a test run) is a
fresh local folder created and registered.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "contentlake") -> SparkSession:
    """A session with the settings every job assumes: UTC clock, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's ``spark.checkpoint.dir``.

    Only when no checkpoint folder is configured and the session runs in local mode (a laptop or
    a test run) is a new local folder created and registered with ``setCheckpointDir`` (the
    setting itself cannot change on a running session); on a cluster the setting is required.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contentlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def attempt_id() -> str:
    """A name for one attempt at a step: later attempts sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    if not exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(path)]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can see a local path."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small marker file (a pointer or a progress note) through Hadoop's file system.

    Markers are never overwritten: callers give each one a path of its own.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a marker file written by :func:`write_text`; ``None`` when it is absent."""
    if not exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


__all__ = [
    "build_session", "work_root", "fresh_dir", "attempt_id", "list_names", "exists", "write_text", "read_text",
    "local_path", "materialize",
]


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Cut lineage: write ``df`` as Parquet under the shared work folder and read it back.

    Used where one decision feeds several outputs, so it is computed once (a reliable
    ``checkpoint()`` would compute it a second time to write it) and survives the loss of
    executors, unlike a local checkpoint.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
