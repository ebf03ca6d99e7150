"""Catalog views: articles joined with their series, live tags and content.

"Published" means: the article is not deleted, its series is not deleted, and it has a content
row. Live tags of an article are links with ``is_del`` false to tags with ``is_del`` false,
ordered by tag id; articles without live tags carry null arrays (not empty ones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.sources.tables import Catalog


def topic_tag_arrays(topic_tag: DataFrame, tag: DataFrame) -> DataFrame:
    """Per article with live tags: aligned ``tag_ids`` and ``tag_names``, ordered by tag id."""
    live_links = topic_tag.where(~F.col("is_del")).select("topic_id", "tag_id")
    live_tags = tag.where(~F.col("is_del")).select(F.col("id").alias("tag_id"), "name")
    pairs = live_links.join(live_tags, "tag_id", "inner")
    grouped = pairs.groupBy("topic_id").agg(
        F.array_sort(F.collect_set(F.struct("tag_id", "name"))).alias("_tags")
    )
    return grouped.select(
        "topic_id",
        F.transform("_tags", lambda t: t["tag_id"]).alias("tag_ids"),
        F.transform("_tags", lambda t: t["name"]).alias("tag_names"),
    )


def topic_subject_list(cat: Catalog) -> DataFrame:
    """Every article whose series exists, deleted rows kept, with both deletion flags."""
    subjects = cat.subject.select(
        F.col("id").alias("_sid"),
        F.col("name").alias("subject_name"),
        F.col("slug").alias("subject_slug"),
        F.col("is_del").alias("subject_is_del"),
    )
    return cat.topic.join(subjects, F.col("subject_id") == F.col("_sid"), "inner").select(
        "id", "title", "slug", "subject_id", "subject_name", "subject_slug", "is_del", "subject_is_del"
    )


def topic_list_with_tags(cat: Catalog) -> DataFrame:
    """:func:`topic_subject_list` plus live tag arrays; untagged articles keep null arrays."""
    arrays = topic_tag_arrays(cat.topic_tag, cat.tag).withColumnRenamed("topic_id", "id")
    return topic_subject_list(cat).join(arrays, "id", "left")


def topic_edit_view(cat: Catalog) -> DataFrame:
    """Every article with a content row, in editable form, whatever its flags."""
    arrays = topic_tag_arrays(cat.topic_tag, cat.tag).select(F.col("topic_id").alias("id"), "tag_names")
    content = cat.topic_content.select(F.col("topic_id").alias("id"), "md")
    return (
        cat.topic.join(content, "id", "inner")
        .join(arrays, "id", "left")
        .select("id", "title", "subject_id", "slug", "summary", "author", "src", "md", "tag_names")
    )


def _published_base(cat: Catalog, content: DataFrame | None = None) -> DataFrame:
    """Live articles of live series that have content, with series slug and name.

    ``content`` (keyed by ``id``) is inner-joined when given; otherwise content is only
    tested for existence, so no body column is read.
    """
    subjects = cat.subject.where(~F.col("is_del")).select(
        F.col("id").alias("_sid"), F.col("slug").alias("subject_slug"), F.col("name").alias("subject_name")
    )
    live = cat.topic.where(~F.col("is_del")).join(subjects, F.col("subject_id") == F.col("_sid"), "inner").drop("_sid")
    if content is None:
        return live.join(cat.topic_content.select(F.col("topic_id").alias("id")), "id", "left_semi")
    return live.join(content, "id", "inner")


def published_ids(cat: Catalog) -> DataFrame:
    """Ids and permalink parts of published articles (no tags, no bodies)."""
    return _published_base(cat).select("id", "subject_id", "subject_slug", "slug", "hit", "title")


def published_topics(cat: Catalog) -> DataFrame:
    """The rows every public listing shows: published articles with series, live tags and summary."""
    arrays = topic_tag_arrays(cat.topic_tag, cat.tag).select(F.col("topic_id").alias("id"), "tag_names")
    return (
        _published_base(cat)
        .join(arrays, "id", "left")
        .select("id", "title", "slug", "subject_slug", "subject_name", "tag_names", "summary")
    )


def published_excerpts(cat: Catalog, length: int = 200) -> DataFrame:
    """Published articles whose summary is the first ``length`` characters of their Markdown."""
    arrays = topic_tag_arrays(cat.topic_tag, cat.tag).select(F.col("topic_id").alias("id"), "tag_names")
    excerpts = cat.topic_content.select(
        F.col("topic_id").alias("id"), F.substring("md", 1, length).alias("excerpt")
    )
    return (
        _published_base(cat, excerpts)
        .join(arrays, "id", "left")
        .select("id", "title", "slug", "subject_slug", "subject_name", "tag_names", F.col("excerpt").alias("summary"))
    )


def topic_detail(cat: Catalog) -> DataFrame:
    """Published articles as the article page shows them: HTML, live tags, counters, series."""
    arrays = topic_tag_arrays(cat.topic_tag, cat.tag).select(F.col("topic_id").alias("id"), "tag_names")
    html = cat.topic_content.select(F.col("topic_id").alias("id"), "html")
    return (
        _published_base(cat, html)
        .join(arrays, "id", "left")
        .select(
            "id", "title", "subject_id", "slug", "author", "src", "html", "tag_names",
            "subject_slug", "dateline", "hit", "subject_name",
        )
    )
