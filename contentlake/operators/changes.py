"""Bulk catalog changes: each job maps ``(catalog, requests)`` to ``(outcomes, new tables)``.

Plain Parquet tables have no UPDATE or MERGE, so every change is a join that yields the next
table. Decisions follow :mod:`contentlake.operators.batches`; lengths count characters and an
excess made only of spaces is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.functions.text import within_limit
from contentlake.operators.batches import (
    apply_updates,
    create_statuses,
    distinct_requests,
    flag_statuses,
    update_statuses,
)
from contentlake.sources.schemas import LENGTH_LIMITS


@dataclass(frozen=True)
class Change:
    """Outcome of one batch: one row per request, plus the table(s) after it.

    Article batches also tell ``rows``: per table, only what they add or rewrite. Links of a rewritten article
    replace all that it had.
    """

    outcomes: DataFrame
    tables: dict[str, DataFrame]
    rows: dict[str, DataFrame] = field(default_factory=dict)


def _batch(changes: DataFrame, entity: str, ops: tuple[str, ...]) -> DataFrame:
    return distinct_requests(changes).where((F.col("entity") == entity) & F.col("op").isin(*ops))


def _fits(table: str, **cols: str) -> Column:
    """Every named request column is non-null and within the table column's limit."""
    cond = F.lit(True)
    for request_col, table_col in cols.items():
        c = F.col(request_col)
        cond = cond & c.isNotNull() & within_limit(c, LENGTH_LIMITS[table][table_col])
    return cond


def subject_valid() -> Column:
    return _fits("subject", name="name", slug="slug", summary="summary")


def tag_valid() -> Column:
    return _fits("tag", name="name")


def _create(requests: DataFrame, table: DataFrame, key: str, valid: Column, row: list[Column]) -> Change:
    decided = create_statuses(requests, table, [(key, key)], valid, table.schema["id"].dataType.simpleString())
    new_rows = decided.where(F.col("status") == "ok").select(F.col("new_id").alias("id"), *row).select(*table.columns)
    outcomes = decided.select("seq", "status", F.col("new_id").alias("id"))
    return Change(outcomes, {"_new": new_rows, "_table": table.unionByName(new_rows)})


def subject_create(subject: DataFrame, changes: DataFrame) -> Change:
    """Create series unless the slug is taken; ok requests get ids above the largest id."""
    requests = _batch(changes, "subject", ("create",))
    row = [F.col("name"), F.col("slug"), F.col("summary"), F.lit(False).alias("is_del")]
    ch = _create(requests, subject, "slug", subject_valid(), row)
    return Change(ch.outcomes, {"subject": ch.tables["_table"]})


def tag_create(tag: DataFrame, changes: DataFrame) -> Change:
    """Create tags unless the name is taken."""
    requests = _batch(changes, "tag", ("create",))
    ch = _create(requests, tag, "name", tag_valid(), [F.col("name"), F.lit(False).alias("is_del")])
    return Change(ch.outcomes, {"tag": ch.tables["_table"]})


def admin_create(admin: DataFrame, changes: DataFrame) -> Change:
    """Create non-system accounts unless the username is taken; passwords are never output."""
    requests = _batch(changes, "admin", ("create",))
    valid = _fits("admin_account", username="username", password="password")
    row = [F.col("username"), F.col("password"), F.lit(False).alias("is_sys"), F.lit(False).alias("is_del")]
    ch = _create(requests, admin, "username", valid, row)
    return Change(ch.outcomes, {"admin_account": ch.tables["_table"]})


def _update(
    requests: DataFrame,
    table: DataFrame,
    valid: Column,
    claim: str | None,
    columns: list[str],
    apply_to: DataFrame | None = None,
    claim_table: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Decide updates against ``table`` and apply the ok ones to ``apply_to`` (default ``table``)."""
    claims = [(claim, claim)] if claim else None
    decided = update_statuses(requests, table, valid, claims, claim_table=claim_table)
    ok = decided.where(F.col("status") == "ok").select(F.col("target_id").alias("id"), *columns)
    target = table if apply_to is None else apply_to
    new_table = apply_updates(target, ok.withColumn("id", F.col("id").cast(table.schema["id"].dataType)), columns)
    return decided, new_table


def subject_update(subject: DataFrame, changes: DataFrame) -> Change:
    """Replace name, slug and summary, refusing slugs held by another series."""
    decided, table = _update(_batch(changes, "subject", ("update",)), subject, subject_valid(), "slug", ["name", "slug", "summary"])
    return Change(decided.select("seq", "status", F.col("target_id").cast("int").alias("id")), {"subject": table})


def tag_rename(tag: DataFrame, changes: DataFrame) -> Change:
    """Rename tags, refusing names held by another tag."""
    decided, table = _update(_batch(changes, "tag", ("update",)), tag, tag_valid(), "name", ["name"])
    return Change(decided.select("seq", "status", F.col("target_id").cast("int").alias("id")), {"tag": table})


def admin_update(admin: DataFrame, changes: DataFrame) -> Change:
    """Replace stored password hashes, system and deleted accounts included."""
    valid = _fits("admin_account", password="password")
    decided, table = _update(_batch(changes, "admin", ("update",)), admin, valid, None, ["password"])
    return Change(decided.select("seq", "status", F.col("target_id").cast("int").alias("id")), {"admin_account": table})


def _flags(
    requests: DataFrame, table: DataFrame, skip: Column | None = None, apply_to: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Decide delete/restore requests; return them with the final flag, and the new table."""
    decided = flag_statuses(requests.withColumn("_flag", F.col("op") == "delete"), table, skip=skip)
    ok = decided.where(F.col("status") == "ok").select(
        F.col("target_id").cast(table.schema["id"].dataType).alias("id"), F.col("_flag").alias("is_del")
    )
    new_table = apply_updates(table if apply_to is None else apply_to, ok, ["is_del"])
    final = new_table.select(F.col("id").cast("long").alias("target_id"), F.col("is_del").alias("_final"))
    return decided.join(final, "target_id", "left"), new_table


def soft_delete(subject: DataFrame, tag: DataFrame, changes: DataFrame) -> Change:
    """Set or clear ``is_del`` on series and tags; articles and links are untouched."""
    outcomes, tables = [], {}
    for entity, table in (("subject", subject), ("tag", tag)):
        decided, new_table = _flags(_batch(changes, entity, ("delete", "restore")), table)
        tables[entity] = new_table
        outcomes.append(
            decided.select(
                "seq", "entity", F.col("target_id").alias("id"), "status",
                F.when(F.col("status") != "not_found", F.col("_final")).alias("is_del"),
            )
        )
    return Change(outcomes[0].unionByName(outcomes[1]), tables)


def admin_soft_delete(admin: DataFrame, changes: DataFrame) -> Change:
    """Delete or restore accounts, silently skipping system accounts."""
    decided, table = _flags(_batch(changes, "admin", ("delete", "restore")), admin, skip=F.col("is_sys"))
    outcomes = decided.select(
        "seq", F.col("target_id").alias("id"), "status",
        F.when(F.col("status") != "not_found", F.col("_final")).alias("is_del"),
    )
    return Change(outcomes, {"admin_account": table})


def topic_soft_delete(topic: DataFrame, topic_tag: DataFrame, changes: DataFrame) -> Change:
    """Delete or restore articles together with every one of their links."""
    decided, new_topic = _flags(_batch(changes, "topic", ("delete", "restore")), topic)
    ok = decided.where(F.col("status") == "ok").select(F.col("target_id").alias("topic_id"), F.col("_flag").alias("_new_flag"))
    links = topic_tag.join(ok, "topic_id", "left")
    new_links = links.select(
        "topic_id", "tag_id", F.coalesce(F.col("_new_flag"), F.col("is_del")).alias("is_del")
    )
    link_counts = topic_tag.select("topic_id", "tag_id").distinct().groupBy("topic_id").agg(F.count(F.lit(1)).alias("_links"))
    outcomes = decided.join(link_counts.withColumnRenamed("topic_id", "target_id"), "target_id", "left").select(
        "seq", F.col("target_id").alias("id"), "status",
        F.when(F.col("status") == "ok", 1).otherwise(0).cast("long").alias("topic_rows"),
        F.when(F.col("status") == "ok", F.coalesce(F.col("_links"), F.lit(0))).otherwise(0).cast("long").alias("link_rows"),
    )
    return Change(outcomes, {"topic": new_topic, "topic_tag": new_links})


def latest_bodies(topic_changes: DataFrame, topic: DataFrame) -> DataFrame:
    """Latest Markdown per existing article from update requests: ``topic_id, md``."""
    updates = distinct_requests(topic_changes).where(
        (F.col("op") == "update") & F.col("id").isNotNull() & F.col("md").isNotNull()
    ).join(topic.select("id"), "id", "left_semi")
    latest = updates.groupBy("id").agg(F.max(F.struct("seq", "md")).alias("_l"))
    return latest.select(F.col("id").alias("topic_id"), F.col("_l.md").alias("md"))


def content_upsert(topic_content: DataFrame, topic: DataFrame, topic_changes: DataFrame, render) -> DataFrame:
    """New ``topic_content``: stored rows unchanged unless an update brings new Markdown.

    ``render`` maps a ``(topic_id, md)`` DataFrame to one with ``html`` added.
    """
    bodies = latest_bodies(topic_changes, topic)
    rendered = render(bodies).select("topic_id", "md", "html")
    kept = topic_content.join(bodies.select("topic_id"), "topic_id", "left_anti")
    return kept.select("topic_id", "md", "html").unionByName(rendered)
