"""Merge live tags whose names differ only in letter case or in white space around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.functions.text import fold_case, trim_spaces
from contentlake.operators.changes import Change
from contentlake.session import materialize


def tag_merge(tag: DataFrame, topic_tag: DataFrame) -> Change:
    """One outcome per merged tag: ``tag_id, name, kept_id, kept_name, articles``.

    Of alike live tags the smallest id stays. The others are deleted, and their links go to the tag that
    stays; an article keeps one link to it, live if any of its links was. ``articles`` counts the articles
    that had a live link to the merged tag.
    """
    live = tag.where(~F.col("is_del")).withColumn("_key", fold_case(trim_spaces(F.col("name"))))
    kept = live.groupBy("_key").agg(F.min_by(F.struct("id", "name"), "id").alias("_kept"))
    merged = live.join(kept, "_key").where(F.col("id") != F.col("_kept.id")).select(
        F.col("id").alias("tag_id"), "name", F.col("_kept.id").alias("kept_id"), F.col("_kept.name").alias("kept_name")
    )
    merged = materialize(merged, "merged-tags")

    links = topic_tag.where(~F.col("is_del")).join(merged.select("tag_id"), "tag_id", "left_semi")
    articles = links.groupBy("tag_id").agg(F.count_distinct("topic_id").alias("articles"))
    outcomes = merged.join(articles, "tag_id", "left").withColumn("articles", F.coalesce("articles", F.lit(0).cast("long")))

    gone = merged.select(F.col("tag_id").alias("id"), F.lit(True).alias("_gone"))
    new_tag = tag.join(gone, "id", "left").select("id", "name", (F.col("is_del") | F.col("_gone").isNotNull()).alias("is_del"))
    # Links to tags that take no part stay as they are, row by row.
    target = merged.select("tag_id", "kept_id").unionByName(merged.select(F.col("kept_id").alias("tag_id"), "kept_id").distinct())
    routed = topic_tag.join(target, "tag_id", "left")
    moved = routed.where(F.col("kept_id").isNotNull()).groupBy("topic_id", F.col("kept_id").alias("tag_id")).agg(F.min("is_del").alias("is_del"))
    new_links = routed.where(F.col("kept_id").isNull()).select("topic_id", "tag_id", "is_del").unionByName(moved)
    return Change(outcomes, {"tag": new_tag, "topic_tag": new_links})
