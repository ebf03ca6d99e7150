"""Key lookups in bulk: resolve a table of keys against the catalog, flagging misses.

Each lookup takes the distinct keys seen in a log and left-joins them to the catalog, so a
single job answers every key instead of one query per request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.functions.text import tag_pieces
from contentlake.operators.views import _published_base, topic_edit_view, topic_tag_arrays
from contentlake.sources.tables import Catalog


def _first_by_id(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the columns of the row with the smallest ``id`` holding it."""
    picked = df.groupBy(*keys).agg(F.min(F.struct("id", *[c for c in cols if c != "id"])).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def subject_lookup(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Every series slug seen in the view log, resolved to its live series (smallest id on ties)."""
    keys = view_events.where(F.col("subject_slug").isNotNull()).select("subject_slug").distinct()
    live = _first_by_id(
        cat.subject.where(~F.col("is_del")).withColumnRenamed("slug", "subject_slug"), ["subject_slug"], ["id", "name", "summary"]
    ).withColumn("found", F.lit(True))
    return keys.join(live, "subject_slug", "left").select(
        "subject_slug", F.coalesce("found", F.lit(False)).alias("found"), "id", "name", "summary"
    )


def typed_tag_names(topic_changes: DataFrame) -> DataFrame:
    """Distinct tag names typed in article change requests, untrimmed."""
    requests = topic_changes.dropDuplicates(["seq"])
    return tag_pieces(requests).select("name").distinct()


def tag_lookup(cat: Catalog, topic_changes: DataFrame) -> DataFrame:
    """Every typed tag name resolved to its live tag."""
    live = _first_by_id(cat.tag.where(~F.col("is_del")), ["name"], ["id"]).withColumn("found", F.lit(True))
    return typed_tag_names(topic_changes).join(live, "name", "left").select(
        "name", F.coalesce("found", F.lit(False)).alias("found"), "id"
    )


def admin_lookup(cat: Catalog, admin_requests: DataFrame) -> DataFrame:
    """Every username used at login resolved to its live account, without the password."""
    keys = admin_requests.where(F.col("username").isNotNull()).select("username").distinct()
    live = _first_by_id(cat.admin_account.where(~F.col("is_del")), ["username"], ["id", "is_sys"]).withColumn(
        "found", F.lit(True)
    )
    return keys.join(live, "username", "left").select(
        "username", F.coalesce("found", F.lit(False)).alias("found"), "id", "is_sys"
    )


def topic_edit_lookup(cat: Catalog, topic_changes: DataFrame) -> DataFrame:
    """The edit view of every article named by an update request, deleted or not."""
    keys = topic_changes.where((F.col("op") == "update") & F.col("id").isNotNull()).select("id").distinct()
    view = topic_edit_view(cat).join(keys, "id", "left_semi").withColumn("found", F.lit(True))
    return keys.join(view, "id", "left").select(
        "id", F.coalesce("found", F.lit(False)).alias("found"),
        "title", "subject_id", "slug", "summary", "author", "src", "md", "tag_names",
    )


def topic_detail_lookup(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Every permalink in the view log resolved to its article page row.

    Permalinks find their article first; bodies are joined by article id alone.
    """
    keys = (
        view_events.where(F.col("subject_slug").isNotNull() & F.col("slug").isNotNull())
        .select("subject_slug", "slug")
        .distinct()
    )
    cols = ["id", "title", "author", "src", "dateline", "hit", "subject_name"]
    named = _first_by_id(
        _published_base(cat).join(keys, ["subject_slug", "slug"], "left_semi"), ["subject_slug", "slug"], cols
    ).withColumn("found", F.lit(True))
    arrays = topic_tag_arrays(cat.topic_tag, cat.tag).select(F.col("topic_id").alias("id"), "tag_names")
    html = cat.topic_content.select(F.col("topic_id").alias("id"), "html")
    return (
        keys.join(named, ["subject_slug", "slug"], "left")
        .join(arrays, "id", "left")
        .join(html, "id", "left")
        .select(
            "subject_slug", "slug", F.coalesce("found", F.lit(False)).alias("found"),
            "id", "title", "author", "src", "html", "tag_names", "dateline", "hit", "subject_name",
        )
    )


def target_lookup(cat: Catalog, catalog_changes: DataFrame) -> DataFrame:
    """Every id named in the back-office change log resolved to its row, deleted or not.

    ``current_key`` is the row's slug, name or username; an unknown id or entity is not found.
    """
    keys = catalog_changes.where(F.col("target_id").isNotNull()).select("entity", F.col("target_id").alias("id")).distinct()
    held = [
        table.select(F.lit(entity).alias("entity"), F.col("id").cast("long").alias("id"), F.col(key).alias("current_key"), "is_del")
        for entity, table, key in (
            ("subject", cat.subject, "slug"), ("tag", cat.tag, "name"),
            ("admin", cat.admin_account, "username"), ("topic", cat.topic, "slug"),
        )
    ]
    rows = reduce(DataFrame.unionByName, held).withColumn("found", F.lit(True))
    return keys.join(rows, ["entity", "id"], "left").select(
        "entity", "id", F.coalesce("found", F.lit(False)).alias("found"), "current_key", "is_del"
    )


def key_exists(cat: Catalog, catalog_changes: DataFrame) -> DataFrame:
    """For each series slug or tag name requested, whether a different row already holds it.

    Holders are pre-aggregated per value (how many rows hold it, and the smallest id), so the
    join to the requests is one-to-at-most-one whatever the data holds.
    """
    requests = catalog_changes.dropDuplicates(["seq"]).where(F.col("op").isin("create", "update"))
    subj = requests.where((F.col("entity") == "subject") & F.col("slug").isNotNull()).select(
        "seq", "entity", F.col("slug").alias("value"), "target_id", "op"
    )
    tags = requests.where((F.col("entity") == "tag") & F.col("name").isNotNull()).select(
        "seq", "entity", F.col("name").alias("value"), "target_id", "op"
    )

    def holders(table: DataFrame, col: str, entity: str) -> DataFrame:
        return table.groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("_n"), F.min("id").cast("long").alias("_holder")
        ).withColumn("entity", F.lit(entity))

    held = holders(cat.subject, "slug", "subject").unionByName(holders(cat.tag, "name", "tag"))
    joined = subj.unionByName(tags).join(held, ["entity", "value"], "left")
    other = (F.col("_n") > 1) | (
        (F.col("_n") == 1) & ((F.col("op") == "create") | ~F.col("_holder").eqNullSafe(F.col("target_id")))
    )
    return joined.select("seq", "entity", "value", F.coalesce(other, F.lit(False)).alias("taken"))
