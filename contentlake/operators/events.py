"""View-log analytics: hit counters, per-view counter display, daily views and rankings.

A view counts when its exact ``(subject_slug, slug)`` names a published article; rows sharing
``event_id`` are one view. Counting jobs aggregate views per permalink *before* joining the
catalog, so a very popular article is combined map-side instead of flowing through one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.functions.ranking import bucketed_row_number, running_max_before
from contentlake.functions.time import utc_day
from contentlake.operators.views import published_ids
from contentlake.session import materialize
from contentlake.sources.tables import Catalog

PERMALINK = ["subject_slug", "slug"]


def distinct_views(view_events: DataFrame) -> DataFrame:
    """One row per ``event_id``.

    Rows sharing an ``event_id`` are identical resent copies, so a plain ``distinct`` over the
    log's columns removes them with a hash aggregate (combined map-side) rather than a sort.
    """
    return view_events.select("event_id", "ts", "subject_slug", "slug").distinct()


def counted_views(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Every counted view with its article: ``event_id, ts, id, hit``."""
    published = published_ids(cat).select(*PERMALINK, "id", "hit")
    return distinct_views(view_events).join(published, PERMALINK, "inner").select("event_id", "ts", "id", "hit")


def views_per_article(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Counted views per published article that has any: ``id, views``."""
    per_link = distinct_views(view_events).groupBy(*PERMALINK).agg(F.count(F.lit(1)).alias("views"))
    published = published_ids(cat).select(*PERMALINK, "id")
    return per_link.join(published, PERMALINK, "inner").groupBy("id").agg(F.sum("views").alias("views"))


def hit_counts(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Per article: stored hit, counted views and the new hit."""
    views = views_per_article(cat, view_events)
    return cat.topic.select("id", F.col("hit").alias("old_hit")).join(views, "id", "left").select(
        "id",
        "old_hit",
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        (F.col("old_hit").cast("long") + F.coalesce("views", F.lit(0))).alias("hit"),
    )


def topics_with_new_hits(cat: Catalog, counts: DataFrame) -> DataFrame:
    """The article table with ``hit`` replaced by the recounted value; other columns unchanged."""
    new = counts.select("id", F.col("hit").alias("_new_hit"))
    cols = [F.col("_new_hit").cast("int").alias("hit") if c == "hit" else F.col(c) for c in cat.topic.columns]
    return cat.topic.join(new, "id", "left").select(*cols)


def hit_display(cat: Catalog, view_events: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """The counter each counted view showed: stored hit plus the view's rank for its article.

    Ranks are exact but computed per ``(article, time bucket)``, so the most read article is
    numbered by many tasks. The counted views are written once, since both the bucket sizes and
    the ranks need them.
    """
    views = materialize(counted_views(cat, view_events), "counted-views")
    ranked = bucketed_row_number(
        views, ["id"], [F.col("ts"), F.col("event_id")], F.floor(F.unix_seconds("ts") / bucket_seconds), out_col="n"
    )
    return ranked.select("event_id", "id", (F.col("hit").cast("long") + F.col("n")).alias("shown_hit"))


def daily_views(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Counted views per published article and UTC day of event time."""
    per_day = (
        distinct_views(view_events)
        .withColumn("day", utc_day(F.col("ts")))
        .groupBy(*PERMALINK, "day")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    published = published_ids(cat).select(*PERMALINK, "id")
    return per_day.join(published, PERMALINK, "inner").groupBy("id", "day").agg(F.sum("views").cast("long").alias("views"))


def trending_topics(cat: Catalog, view_events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most viewed published articles per UTC day (ties: smaller id first)."""
    daily = daily_views(cat, view_events)
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("id").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.join(cat.topic.select("id", "title"), "id", "inner").select("day", "rank", "id", "title", "views")


def _live_published_links(cat: Catalog) -> DataFrame:
    """Distinct live links of published articles to live tags: ``id, tag_id, name``."""
    live_tags = cat.tag.where(~F.col("is_del")).select(F.col("id").alias("tag_id"), "name")
    links = cat.topic_tag.where(~F.col("is_del")).select(F.col("topic_id").alias("id"), "tag_id").distinct()
    return links.join(published_ids(cat).select("id"), "id", "left_semi").join(live_tags, "tag_id", "inner")


def tag_views(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Per live tag on published articles: how many such articles, and their counted views."""
    views = views_per_article(cat, view_events)
    return (
        _live_published_links(cat)
        .join(views, "id", "left")
        .groupBy("tag_id", "name")
        .agg(F.count(F.lit(1)).alias("articles"), F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"))
        .select("tag_id", "name", "articles", "views")
    )


def subject_views(cat: Catalog, view_events: DataFrame) -> DataFrame:
    """Per live series: published articles, their stored hits, and their counted views."""
    views = views_per_article(cat, view_events)
    per_subject = (
        published_ids(cat)
        .join(views, "id", "left")
        .groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.sum(F.col("hit").cast("long")).alias("stored_hits"),
            F.sum("views").alias("views"),
        )
    )
    subjects = cat.subject.where(~F.col("is_del")).select(F.col("id").alias("subject_id"), "slug")
    return subjects.join(per_subject, "subject_id", "left").select(
        "subject_id",
        "slug",
        F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
        F.coalesce("stored_hits", F.lit(0)).cast("long").alias("stored_hits"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
    )


def late_view_report(view_events: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """How late views arrive relative to the log's progress, per UTC day of event time.

    A view's delay is the largest ``ts`` among views with smaller ``event_id`` minus its own
    ``ts`` (0 if negative or none); see :func:`running_max_before`.
    """
    views = distinct_views(view_events).select("event_id", "ts")
    marked = running_max_before(views, "event_id", F.unix_micros("ts"), bucket_width)
    delay = F.greatest(F.coalesce(F.col("_prior") - F.col("_v"), F.lit(0)), F.lit(0))
    per_view = marked.select(utc_day(F.col("ts")).alias("day"), delay.alias("_delay"))
    hour = 3600 * 1_000_000
    return per_view.groupBy("day").agg(
        F.count(F.lit(1)).alias("views"),
        F.count(F.when(F.col("_delay") > hour, 1)).alias("late_1h"),
        F.count(F.when(F.col("_delay") > 6 * hour, 1)).alias("late_6h"),
        F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_s"),
    )
