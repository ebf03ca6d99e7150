"""Streaming view counters: article hits and per-day views.

Duplicates (same ``event_id``) are dropped within a batch and against the ``event_id`` values
stored by earlier batches; that store is partitioned by batch and UTC day, and a copy always
carries the same ``ts``, so each batch only reads the day partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.functions.time import utc_day
from contentlake.operators.events import PERMALINK
from contentlake.operators.views import published_ids
from contentlake.sources.schemas import VIEW_EVENTS
from contentlake.sources.tables import Catalog
from contentlake.streaming.ledger import Ledger, batch_max, read_stream, run_available, split_late

SEEN_SCHEMA = "event_id long, subject_slug string, slug string, day date"


def _new_views(ledger: Ledger, batch: DataFrame, batch_id: int) -> DataFrame:
    """Views of this batch not seen by earlier batches; recorded as seen under this batch.

    Only the day partitions this batch touches are read back (a copy carries the same ``ts``,
    so it can only sit in the same day), so the check does not grow with the stream's history.
    """
    views = batch.dropDuplicates(["event_id"]).select("event_id", *PERMALINK, utc_day(F.col("ts")).alias("day"))
    # The batch's calendar days: a handful of values, used as a literal partition filter.
    days = [r["day"] for r in views.select("day").distinct().collect()]
    seen = ledger.read("seen", SEEN_SCHEMA, before=batch_id).where(F.col("day").isin(days)).select("event_id", "day")
    new = views.join(seen, ["event_id", "day"], "left_anti")
    ledger.write("seen", batch_id, new, partition_by=["day"])
    return ledger.read("seen", SEEN_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")


def read_views(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return read_stream(spark, source, VIEW_EVENTS, files_per_batch)


def hit_stream(spark: SparkSession, cat: Catalog, source: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the counter stream over everything available and return current counters.

    Per batch, counted views per article are written as a delta; the counters are the stored
    ``hit`` plus the sum of all deltas: ``id, old_hit, views, hit``.
    """
    ledger = Ledger(spark, state)
    published = published_ids(cat).select(*PERMALINK, "id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _new_views(ledger, batch, batch_id)
        per_link = new.groupBy(*PERMALINK).agg(F.count(F.lit(1)).alias("views"))
        delta = per_link.join(published, PERMALINK, "inner").groupBy("id").agg(F.sum("views").alias("views"))
        ledger.write("deltas", batch_id, delta)

    run_available(read_views(spark, source, files_per_batch), handle, f"{state}/checkpoint", "hit_stream")
    return current_hits(ledger, cat)


def current_hits(ledger: Ledger, cat: Catalog) -> DataFrame:
    deltas = ledger.read("deltas", "id long, views long").groupBy("id").agg(F.sum("views").alias("views"))
    return cat.topic.select("id", F.col("hit").alias("old_hit")).join(deltas, "id", "left").select(
        "id", "old_hit", F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        (F.col("old_hit").cast("long") + F.coalesce("views", F.lit(0))).alias("hit"),
    )


def daily_views_stream(
    spark: SparkSession,
    cat: Catalog,
    source: str,
    state: str,
    allowance_seconds: int = 6 * 3600,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Per-article daily views; a day is finalized once the allowance past its end has passed.

    Views more than the allowance behind the log's progress are dropped and stored apart
    (:func:`dropped_views`). Returns finalized days plus the running counts of open days.
    """
    ledger = Ledger(spark, state)
    published = published_ids(cat).select(*PERMALINK, "id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        prior = ledger.prior_max(batch_id)
        unique = batch.dropDuplicates(["event_id"])
        kept, late = split_late(unique, "event_id", "ts", allowance_seconds, prior)
        ledger.write("dropped", batch_id, late)
        new = _new_views(ledger, kept, batch_id)
        counts = (
            new.groupBy(*PERMALINK, "day").agg(F.count(F.lit(1)).alias("views"))
            .join(published, PERMALINK, "inner")
            .groupBy("id", "day").agg(F.sum("views").alias("views"))
        )
        ledger.write("counts", batch_id, counts, partition_by=["day"])
        latest = batch_max(unique, "ts", prior)
        ledger.record(batch_id, latest)
        # Days whose end plus the allowance was passed in this batch become final now; only
        # their partitions are read.
        closing_days = _days_closing(ledger.partition_values("counts", "day"), prior, latest, allowance_seconds)
        closing = ledger.read("counts", "id long, views long, day date").where(F.col("day").isin(closing_days))
        final = closing.groupBy("id", "day").agg(F.sum("views").cast("long").alias("views"))
        ledger.write("final", batch_id, final)

    run_available(read_views(spark, source, files_per_batch), handle, f"{state}/checkpoint", "daily_views_stream")
    final = ledger.read("final", "id long, day date, views long").drop("batch_id")
    open_days = (
        ledger.read("counts", "id long, day date, views long")
        .join(final.select("day").distinct(), "day", "left_anti")
        .groupBy("id", "day").agg(F.sum("views").cast("long").alias("views"))
    )
    return final.select("id", "day", "views").unionByName(open_days.select("id", "day", "views"))


def _days_closing(days: list, prior: int | None, latest: int | None, allowance_seconds: int) -> list:
    """The ``days`` whose end plus the allowance lies in ``(prior, latest]`` (epoch micros)."""
    import datetime as dt

    if latest is None:
        return []
    epoch = dt.date(1970, 1, 1)
    low = -(1 << 62) if prior is None else prior

    def closes(day) -> int:
        return ((day - epoch).days + 1) * 86_400 * 1_000_000 + allowance_seconds * 1_000_000

    return [d for d in days if low < closes(d) <= latest]


def dropped_views(spark: SparkSession, state: str) -> DataFrame:
    """Views the daily stream dropped as too late."""
    return Ledger(spark, state).read("dropped", "event_id long, ts timestamp, subject_slug string, slug string")
