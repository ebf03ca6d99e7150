"""Decoding raw change logs into typed requests, and quarantining bad ones before any batch.

Raw logs are written by forms and back-office tools and checked by nothing: fields may be
missing, ids typed as free text, and requests resent. Rows sharing ``seq`` are one request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.functions.text import is_plain_int, to_int

ARTICLE_FIELDS = ["subject_id", "title", "slug", "summary", "src", "author", "md", "tags"]

# Entity/op pairs the back office can log, and the fields each one needs besides its keys.
CATALOG_OPS: dict[tuple[str, str], tuple[str, ...]] = {
    ("subject", "create"): ("name", "slug", "summary"),
    ("subject", "update"): ("target_id", "name", "slug", "summary"),
    ("subject", "delete"): ("target_id",),
    ("subject", "restore"): ("target_id",),
    ("tag", "create"): ("name",),
    ("tag", "update"): ("target_id", "name"),
    ("tag", "delete"): ("target_id",),
    ("tag", "restore"): ("target_id",),
    ("admin", "create"): ("username", "password"),
    ("admin", "update"): ("target_id", "password"),
    ("admin", "delete"): ("target_id",),
    ("admin", "restore"): ("target_id",),
    ("topic", "delete"): ("target_id",),
    ("topic", "restore"): ("target_id",),
}


def article_reason() -> Column:
    """Why an article request is rejected (null when accepted): bad_op, missing_field, bad_type."""
    op = F.col("op")
    missing = F.lit(False)
    for c in ARTICLE_FIELDS:
        missing = missing | F.col(c).isNull()
    missing = missing | ((op == "update") & F.col("id").isNull())
    return (
        F.when(~F.coalesce(op.isin("create", "update"), F.lit(False)), F.lit("bad_op"))
        .when(missing, F.lit("missing_field"))
        .when(~is_plain_int(F.col("subject_id")), F.lit("bad_type"))
    )


def change_ingest(topic_changes: DataFrame) -> DataFrame:
    """One row per request: ``seq, op, accepted, reason, subject_id`` (typed when accepted)."""
    requests = topic_changes.dropDuplicates(["seq"]).withColumn("reason", article_reason())
    return requests.select(
        "seq", "op", F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("reason").isNull(), to_int(F.col("subject_id"))).alias("subject_id"),
    )


def typed_requests(topic_changes: DataFrame) -> DataFrame:
    """Accepted article requests with the request columns and an integer ``subject_id``."""
    requests = topic_changes.dropDuplicates(["seq"]).where(article_reason().isNull())
    return requests.withColumn("subject_id", to_int(F.col("subject_id")))


def write_ingest(topic_changes: DataFrame, path: str) -> None:
    """Write accepted and rejected requests to two separate datasets under ``path``."""
    decided = topic_changes.dropDuplicates(["seq"]).withColumn("reason", article_reason())
    decided.where(F.col("reason").isNull()).drop("reason").withColumn("subject_id", to_int(F.col("subject_id"))).write.mode(
        "errorifexists"
    ).parquet(f"{path}/accepted.parquet")
    decided.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{path}/rejected.parquet")


def catalog_reason() -> Column:
    """Why a back-office request is rejected (null when fine): bad_op or missing_field."""
    known = F.lit(False)
    missing = F.lit(False)
    for (entity, op), needed in CATALOG_OPS.items():
        pair = (F.col("entity") == entity) & (F.col("op") == op)
        known = known | pair
        absent = F.lit(False)
        for c in needed:
            absent = absent | F.col(c).isNull()
        missing = missing | (pair & absent)
    return F.when(~F.coalesce(known, F.lit(False)), F.lit("bad_op")).when(missing, F.lit("missing_field"))


def _conflicts(df: DataFrame) -> DataFrame:
    """``seq`` values whose copies differ in some column."""
    return df.distinct().groupBy("seq").agg(F.count(F.lit(1)).alias("_v")).where(F.col("_v") > 1).select(
        "seq", F.lit(True).alias("_conflict")
    )


def _assess(df: DataFrame, reason: Column, source: str) -> DataFrame:
    one = df.dropDuplicates(["seq"]).withColumn("_reason", reason)
    flagged = one.join(_conflicts(df), "seq", "left")
    final = F.when(F.col("_conflict"), F.lit("conflicting_copies")).otherwise(F.col("_reason"))
    return flagged.withColumn("reason", final).withColumn("source", F.lit(source)).drop("_reason", "_conflict")


def quarantine_changes(topic_changes: DataFrame, catalog_changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check both logs. Returns ``(report, clean_topic, clean_catalog)``.

    ``report`` has one row per ``(source, seq)``: ``source, seq, ok, reason``; the clean outputs
    hold one row per accepted request (resent copies removed).
    """
    topics = _assess(topic_changes, article_reason(), "topic_changes")
    catalog = _assess(catalog_changes, catalog_reason(), "catalog_changes")
    report = topics.select("source", "seq", F.col("reason").isNull().alias("ok"), "reason").unionByName(
        catalog.select("source", "seq", F.col("reason").isNull().alias("ok"), "reason")
    )
    clean_topic = topics.where(F.col("reason").isNull()).select(*topic_changes.columns)
    clean_catalog = catalog.where(F.col("reason").isNull()).select(*catalog_changes.columns)
    return report, clean_topic, clean_catalog


def write_quarantine(topic_changes: DataFrame, catalog_changes: DataFrame, path: str) -> None:
    """Write clean and quarantined requests of both logs to separate datasets under ``path``."""
    topics = _assess(topic_changes, article_reason(), "topic_changes")
    catalog = _assess(catalog_changes, catalog_reason(), "catalog_changes")
    for name, assessed, cols in (("topic_changes", topics, topic_changes.columns), ("catalog_changes", catalog, catalog_changes.columns)):
        assessed.where(F.col("reason").isNull()).select(*cols).write.mode("errorifexists").parquet(f"{path}/clean/{name}.parquet")
        assessed.where(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("errorifexists").parquet(
            f"{path}/quarantine/{name}.parquet"
        )
