"""Operator reports over the view log: broken links and readership per author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.operators.events import PERMALINK, distinct_views, views_per_article
from contentlake.operators.views import published_ids
from contentlake.sources.tables import Catalog


def broken_links(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Permalinks requested in the view log that show no article, with why and how often.

    ``reason`` is the first that applies: ``missing_part`` (a null slug), ``unknown_series``,
    ``deleted_series``, ``unknown_article`` (no article with that slug in the series),
    ``deleted_article`` or ``no_content``. Views are counted once per ``event_id``. Requests are
    pre-aggregated per permalink before any join, so a popular broken link costs one row.
    """
    per_link = distinct_views(view_events).groupBy(*PERMALINK).agg(
        F.count(F.lit(1)).alias("views"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    working = per_link.join(published_ids(cat).select(*PERMALINK, F.lit(True).alias("_ok")), PERMALINK, "left").where(
        F.col("_ok").isNull()
    )
    series = cat.subject.select(F.col("slug").alias("subject_slug"), F.col("id").alias("_sid"), F.col("is_del").alias("_sdel"))
    articles = cat.topic.select(F.col("subject_id").alias("_sid"), "slug", F.col("id").alias("_tid"), F.col("is_del").alias("_tdel"))
    bodies = cat.topic_content.select(F.col("topic_id").alias("_tid"), F.lit(True).alias("_body"))
    joined = working.join(series, "subject_slug", "left").join(articles, ["_sid", "slug"], "left").join(bodies, "_tid", "left")
    reason = (
        F.when(F.col("subject_slug").isNull() | F.col("slug").isNull(), F.lit("missing_part"))
        .when(F.col("_sid").isNull(), F.lit("unknown_series"))
        .when(F.col("_sdel"), F.lit("deleted_series"))
        .when(F.col("_tid").isNull(), F.lit("unknown_article"))
        .when(F.col("_tdel"), F.lit("deleted_article"))
        .when(F.col("_body").isNull(), F.lit("no_content"))
        .otherwise(F.lit("unknown_article"))
    )
    return joined.select(*PERMALINK, reason.alias("reason"), "views", "first_seen", "last_seen").dropDuplicates(PERMALINK)


def author_views(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Per author of published articles: articles, stored hits, counted views, most viewed article.

    Ties for the most viewed article go to the smaller id.
    """
    views = views_per_article(cat, view_events)
    authors = cat.topic.select("id", "author")
    per_article = published_ids(cat).select("id", "hit").join(authors, "id", "inner").join(views, "id", "left").select(
        "author", "id", F.col("hit").cast("long").alias("hit"), F.coalesce("views", F.lit(0)).cast("long").alias("views")
    )
    return per_article.groupBy("author").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("hit").alias("stored_hits"),
        F.sum("views").alias("views"),
        F.min(F.struct((-F.col("views")).alias("nv"), F.col("id").alias("id")))["id"].alias("top_article"),
    )
