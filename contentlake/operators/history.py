"""Every version of every article, and the page views that each one drew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.functions.time import utc_day
from contentlake.sources.tables import Catalog

FIELDS = ("title", "subject_id", "slug", "summary", "author", "src", "md", "tag_names")


def article_states(cat: Catalog, by: tuple[str, ...] = ()) -> DataFrame:
    """``id``, all fields that make up a version, and ``is_del``.

    ``tag_names`` lists the live tags by name. With ``by``, the tables of articles hold several states of each, told
    apart by these columns.
    """
    keys = ["id", *by]
    live_tags = cat.tag.where(~F.col("is_del")).select(F.col("id").alias("tag_id"), "name")
    links = cat.topic_tag.where(~F.col("is_del")).withColumnRenamed("topic_id", "id").join(live_tags, "tag_id")
    names = links.groupBy(*keys).agg(F.collect_set(F.struct("tag_id", "name")).alias("_tags"))
    tags = names.select(*keys, F.array_sort(F.col("_tags")["name"]).alias("tag_names"))
    content = cat.topic_content.withColumnRenamed("topic_id", "id").select(*keys, "md")
    return cat.topic.join(content, keys, "left").join(tags, keys, "left").select(*keys, *FIELDS, "is_del")


def article_versions(states: DataFrame) -> DataFrame:
    """One row per version: ``id, version, from_day, to_day``, its fields and ``is_del``.

    ``states`` holds what articles looked like after each ``day`` that rewrote them, and at first (null). A state
    equal to the one before it is no version.
    """
    in_order = Window.partitionBy("id").orderBy(F.col("day").asc_nulls_first())
    content = F.struct(*FIELDS)
    changed = states.withColumn("_before", F.lag(content).over(in_order)).where(~content.eqNullSafe(F.col("_before"))).drop("_before")
    return changed.select(
        "id", F.row_number().over(in_order).alias("version"), F.col("day").alias("from_day"), F.lead("day").over(in_order).alias("to_day"), *FIELDS, "is_del"
    )


def only_versions(states: DataFrame) -> DataFrame:
    """:func:`article_versions` of articles that no day rewrote: what they were at first is all there is."""
    never = F.lit(None).cast("date")
    return states.select("id", F.lit(1).alias("version"), never.alias("from_day"), never.alias("to_day"), *FIELDS, "is_del")


def version_views(versions: DataFrame, subject: DataFrame, view_events: DataFrame) -> DataFrame:
    """``id, version, views`` of the versions that were viewed.

    A view counts for the published article that held its address when the UTC day of the view began.
    """
    counted = view_events.dropDuplicates(["event_id"]).groupBy("subject_slug", "slug", utc_day(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    live_series = subject.where(~F.col("is_del")).select(F.col("id").alias("subject_id"), F.col("slug").alias("subject_slug"))
    published = versions.where(~F.col("is_del") & F.col("md").isNotNull()).select("id", "version", "from_day", "to_day", "subject_id", "slug")
    current = (F.col("from_day").isNull() | (F.col("from_day") < F.col("day"))) & (F.col("to_day").isNull() | (F.col("to_day") >= F.col("day")))
    viewed = published.join(live_series, "subject_id").join(counted, ["subject_slug", "slug"]).where(current)
    return viewed.groupBy("id", "version").agg(F.sum("n").alias("views"))
