"""Apply the whole back-office change log in one run.

Each ``(entity, op)`` group is one batch decided against the catalog as it was before the log.
All decisions are computed together and materialized once (a small table, one row per
request); every new table is then derived from that table with one or two joins: creates add
rows, updates replace fields, deletes and restores set flags. An update may not claim a value
that a create of the same log took, so the resulting catalog keeps its unique keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.operators import changes as ch
from contentlake.functions.ranking import bucketed_row_number
from contentlake.operators.batches import SEQ_BUCKET, apply_updates, distinct_requests
from contentlake.session import materialize
from contentlake.sources.ingest import catalog_reason
from contentlake.sources.tables import Catalog

DECISION_COLUMNS = ["seq", "entity", "op", "status", "new_id", "target_id", "name", "slug", "summary", "username", "password", "_flag"]


def _keyed_rows(cat: Catalog) -> DataFrame:
    """Every catalog row the log can name, as ``entity, id, key, is_sys``."""
    return reduce(
        DataFrame.unionByName,
        [
            cat.subject.select(F.lit("subject").alias("entity"), F.col("id").cast("long").alias("id"), F.col("slug").alias("key"), F.lit(False).alias("is_sys")),
            cat.tag.select(F.lit("tag").alias("entity"), F.col("id").cast("long").alias("id"), F.col("name").alias("key"), F.lit(False).alias("is_sys")),
            cat.admin_account.select(F.lit("admin").alias("entity"), F.col("id").cast("long").alias("id"), F.col("username").alias("key"), F.coalesce("is_sys", F.lit(False)).alias("is_sys")),
            cat.topic.select(F.lit("topic").alias("entity"), F.col("id").cast("long").alias("id"), F.lit(None).cast("string").alias("key"), F.lit(False).alias("is_sys")),
        ],
    )


def _valid() -> Column:
    """Field validity of a request for its own (entity, op)."""
    subject = ch.subject_valid()
    return (
        F.when(F.col("entity") == "subject", F.when(F.col("op").isin("create", "update"), subject).otherwise(F.lit(True)))
        .when(F.col("entity") == "tag", F.when(F.col("op").isin("create", "update"), ch.tag_valid()).otherwise(F.lit(True)))
        .when(
            F.col("entity") == "admin",
            F.when(F.col("op") == "create", ch._fits("admin_account", username="username", password="password"))
            .when(F.col("op") == "update", ch._fits("admin_account", password="password"))
            .otherwise(F.lit(True)),
        )
        .otherwise(F.lit(True))
    )


def _claim() -> Column:
    """The unique value a request claims: slug, tag name, or username (creates only)."""
    return (
        F.when((F.col("entity") == "subject") & F.col("op").isin("create", "update"), F.col("slug"))
        .when((F.col("entity") == "tag") & F.col("op").isin("create", "update"), F.col("name"))
        .when((F.col("entity") == "admin") & (F.col("op") == "create"), F.col("username"))
    )


def _flag_in_group(df: DataFrame, keys: list[str], eligible: Column, pick, out: str) -> DataFrame:
    picked = df.where(eligible).groupBy(*keys).agg(pick("seq").alias("_picked"))
    return df.join(picked, keys, "left").withColumn(
        out, F.coalesce(eligible & (F.col("seq") == F.col("_picked")), F.lit(False))
    ).drop("_picked")


def decide(cat: Catalog, catalog_changes: DataFrame) -> DataFrame:
    """One row per request with its status, and the values an ok request writes.

    All entities are decided together over :func:`_keyed_rows`, with ``entity`` part of every
    key, so the log costs the same number of joins whatever it contains.
    """
    requests = (
        distinct_requests(catalog_changes)
        .withColumn("_reason", catalog_reason())
        .withColumn("_valid", F.coalesce(_valid(), F.lit(False)))
        .withColumn("_claim", _claim())
        .withColumn("_flag", F.when(F.col("op").isin("delete", "restore"), F.col("op") == "delete"))
    )
    rows = _keyed_rows(cat)
    is_create, is_update = F.col("op") == "create", F.col("op") == "update"
    is_flag = F.col("op").isin("delete", "restore")
    ok_shape = F.col("_reason").isNull()

    targets = rows.select("entity", F.col("id").alias("target_id"), "is_sys", F.lit(True).alias("_known"))
    df = requests.join(targets, ["entity", "target_id"], "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    held = rows.where(F.col("key").isNotNull()).select("entity", F.col("key").alias("_claim")).distinct().withColumn("_held", F.lit(True))
    df = df.join(held, ["entity", "_claim"], "left").withColumn("_held", F.coalesce("_held", F.lit(False)))
    # What follows looks at the requests again and again; from here on they don't need the catalog.
    df = materialize(df, "requests")

    # Creates: taken keys, invalid rows, then the lowest seq per key.
    df = _flag_in_group(df, ["entity", "_claim"], ok_shape & is_create & ~F.col("_held") & F.col("_valid"), F.min, "_first")
    # Updates and flags: the highest seq per target among known (valid, not skipped) requests.
    skip = is_flag & F.coalesce(F.col("is_sys"), F.lit(False))
    keep = ok_shape & (is_update | is_flag) & F.col("_known") & ~skip & (F.col("_valid") | is_flag)
    # Each (entity, op) group is its own batch: updates and flags of one target are kept apart.
    df = df.withColumn("_group", F.when(is_flag, F.lit("flag")).otherwise(F.col("op")))
    df = _flag_in_group(df, ["entity", "_group", "target_id"], keep, F.max, "_kept")

    # Ids of ok creates: dense per entity above the entity's largest id, in seq order.
    create_ok = ok_shape & is_create & F.col("_first")
    bases = rows.groupBy("entity").agg(F.max("id").alias("_base"))
    numbered = bucketed_row_number(
        df.where(create_ok).select("entity", "seq"), ["entity"], [F.col("seq")], F.floor(F.col("seq") / SEQ_BUCKET), out_col="_k"
    ).join(bases, "entity", "left").select("seq", (F.coalesce("_base", F.lit(0)) + F.col("_k")).alias("new_id"))
    df = df.join(numbered, "seq", "left")

    # Claims of kept updates: held by another row before the log, by a create of the log, or by
    # an earlier kept update.
    created_keys = df.where(create_ok).select("entity", F.col("_claim").alias("key"), F.col("new_id").alias("id"))
    holders = (
        rows.where(F.col("key").isNotNull()).select("entity", "key", "id").unionByName(created_keys)
        .groupBy("entity", F.col("key").alias("_claim"))
        .agg(F.count(F.lit(1)).alias("_hn"), F.min("id").alias("_hid"))
    )
    df = df.join(holders, ["entity", "_claim"], "left")
    other = (F.col("_hn") > 1) | ((F.col("_hn") == 1) & ~F.col("_hid").eqNullSafe(F.col("target_id")))
    df = _flag_in_group(df, ["entity", "_claim"], F.col("_kept") & is_update & F.col("_claim").isNotNull(), F.min, "_first_claim")
    clash = F.coalesce(other, F.lit(False)) | (F.col("_claim").isNotNull() & ~F.col("_first_claim"))

    status = (
        F.when(~ok_shape, F.lit("invalid"))
        .when(is_create & F.col("_held"), F.lit("exists"))
        .when(is_create & ~F.col("_valid"), F.lit("invalid"))
        .when(is_create, F.when(F.col("_first"), F.lit("ok")).otherwise(F.lit("exists")))
        .when(~F.col("_known"), F.lit("not_found"))
        .when(is_update & ~F.col("_valid"), F.lit("invalid"))
        .when(skip, F.lit("skipped"))
        .when(~F.col("_kept"), F.lit("superseded"))
        .when(is_update & clash, F.lit("exists"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status).select(*DECISION_COLUMNS)


def _rebuild(table: DataFrame, decisions: DataFrame, entity: str, update_cols: list[str], new_row: list[Column]) -> DataFrame:
    ok = decisions.where((F.col("entity") == entity) & (F.col("status") == "ok"))
    id_type = table.schema["id"].dataType
    updates = ok.where(F.col("op") == "update").select(F.col("target_id").cast(id_type).alias("id"), *update_cols)
    flags = ok.where(F.col("op").isin("delete", "restore")).select(F.col("target_id").cast(id_type).alias("id"), F.col("_flag").alias("is_del"))
    rebuilt = apply_updates(table, updates, update_cols) if update_cols else table
    if new_row:
        created = ok.where(F.col("op") == "create").select(F.col("new_id").cast(id_type).alias("id"), *new_row)
        rebuilt = rebuilt.unionByName(created.select(*table.columns))
    return apply_updates(rebuilt, flags, ["is_del"])


def apply_catalog_changes(cat: Catalog, catalog_changes: DataFrame) -> ch.Change:
    """Outcomes ``seq, entity, op, status, id`` and the new catalog tables."""
    decisions = materialize(decide(cat, catalog_changes))
    tables = {
        "subject": _rebuild(
            cat.subject, decisions, "subject", ["name", "slug", "summary"],
            [F.col("name"), F.col("slug"), F.col("summary"), F.lit(False).alias("is_del")],
        ),
        "tag": _rebuild(cat.tag, decisions, "tag", ["name"], [F.col("name"), F.lit(False).alias("is_del")]),
        "admin_account": _rebuild(
            cat.admin_account, decisions, "admin", ["password"],
            [F.col("username"), F.col("password"), F.lit(False).alias("is_sys"), F.lit(False).alias("is_del")],
        ),
        "topic": _rebuild(cat.topic, decisions, "topic", [], []),
    }
    topic_flags = decisions.where((F.col("entity") == "topic") & (F.col("status") == "ok")).select(
        F.col("target_id").alias("topic_id"), F.col("_flag").alias("_new_flag")
    )
    tables["topic_tag"] = cat.topic_tag.join(topic_flags, "topic_id", "left").select(
        "topic_id", "tag_id", F.coalesce(F.col("_new_flag"), F.col("is_del")).alias("is_del")
    )
    tables["topic_content"] = cat.topic_content
    outcomes = decisions.select(
        "seq", "entity", "op", "status",
        F.when((F.col("op") == "create") & (F.col("status") == "ok"), F.col("new_id")).otherwise(F.col("target_id")).alias("id"),
    )
    return ch.Change(outcomes, tables)
