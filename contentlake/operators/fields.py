"""Per-row field jobs over whole tables: scans, tag lists, clock text, cookies and JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake import SESSION_COOKIE, SITE_TIME_ZONE
from contentlake.functions.text import cookie_value, dateline_text, join_tags, tag_pieces
from contentlake.operators.listings import published_listing
from contentlake.operators.views import topic_tag_arrays
from contentlake.sources.tables import Catalog


def table_scan(table: DataFrame, columns: list[str], predicate: Column | None = None) -> DataFrame:
    """Chosen columns of a table under a predicate; rows where the predicate is null are dropped.

    The predicate and projection reach the Parquet scan as pushed filters and a pruned schema.
    """
    rows = table if predicate is None else table.where(predicate)
    return rows.select(*columns)


def tags_split(topic_changes: DataFrame) -> DataFrame:
    """Every comma-separated tag piece of every change request, kept exactly."""
    return tag_pieces(topic_changes.dropDuplicates(["seq"])).select("seq", "pos", "name")


def tags_join(cat: Catalog) -> DataFrame:
    """Each article's live tag names joined with ``,``; ``''`` when it has none."""
    arrays = topic_tag_arrays(cat.topic_tag, cat.tag).select(F.col("topic_id").alias("id"), "tag_names")
    return cat.topic.select("id").join(arrays, "id", "left").select("id", join_tags(F.col("tag_names")).alias("tags"))


def dateline_format(topic: DataFrame, zone: str = SITE_TIME_ZONE) -> DataFrame:
    """Each article's publication time as wall-clock text in the site's zone."""
    return topic.select("id", dateline_text(F.col("dateline"), zone).alias("dateline_text"))


def cookie_values(admin_requests: DataFrame, name: str = SESSION_COOKIE) -> DataFrame:
    """The session cookie value of each logged request (one row per distinct ``seq``)."""
    return admin_requests.dropDuplicates(["seq"]).select("seq", cookie_value(F.col("cookie"), name).alias("token"))


def json_roundtrip(cat: Catalog) -> DataFrame:
    """Encode each published listing row as JSON, decode it, and check nothing was lost."""
    rows = published_listing(cat)
    fields = ["id", "title", "slug", "subject_slug", "subject_name", "summary", "tag_names"]
    record = F.struct(*fields)
    encoded = rows.select("id", record.alias("_row"), F.to_json(record, {"ignoreNullFields": "false"}).alias("doc"))
    schema = rows.select(*fields).schema
    decoded = encoded.withColumn("_back", F.from_json("doc", schema))
    return decoded.select("id", "doc", F.coalesce(F.col("_back").eqNullSafe(F.col("_row")), F.lit(False)).alias("same"))
