"""Related articles: for each published article, the five others sharing most live tags.

Emitting every pair of articles that share a tag is quadratic in the size of a popular tag, so articles meet under
sets of tags instead, and each set offers only its ``top + 1`` smallest article ids. If ``b`` is among ``a``'s top
``top`` and they share the tags ``I``, every article with all of ``I`` and a smaller id than ``b`` shares as many tags
with ``a`` and ranks ahead of ``b``. So ``b`` is among the ``top + 1`` smallest ids of ``I`` (counting ``a`` itself).

What two articles share is always a *closed* set: no further tag is on all articles that have its tags. So
only closed sets are needed, and articles that share twenty tags meet under one set, not under a million. Closed sets
are grown tag by tag: a set and one more tag lead to all tags that their articles have in common. Each closed set
is reached in one way only: with a further tag that is larger than the one added last, and such that no smaller
tag joins. A set with ``top + 1`` articles or fewer offers them all, so it isn't grown any further.

Both sides of these joins grow with the articles, so they are merged and never broadcast, which would collect one side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlake.operators.views import published_ids
from contentlake.session import materialize
from contentlake.sources.tables import Catalog


def _tag_sets(cat: Catalog) -> DataFrame:
    """``id, tags``: sorted distinct live tag ids of each published article that has any."""
    live_tags = cat.tag.where(~F.col("is_del")).select(F.col("id").alias("tag_id"))
    links = (
        cat.topic_tag.where(~F.col("is_del"))
        .select(F.col("topic_id").alias("id"), "tag_id")
        .join(live_tags, "tag_id", "left_semi")
        .join(published_ids(cat).select("id").hint("merge"), "id", "left_semi")
    )
    return links.groupBy("id").agg(F.array_sort(F.collect_set("tag_id")).alias("tags"))


def _grown(members: DataFrame) -> DataFrame:
    """``key, last, id, tags, size``: the articles of all closed sets that one more tag leads to.

    ``members`` has the same columns for the sets to grow; ``last`` is the tag added last, and ``size`` counts a set's articles.
    """
    added = F.filter("tags", lambda tag: (tag > F.col("last")) & ~F.array_contains("key", tag))
    grown = members.select("key", "id", "tags", F.explode(added).alias("tag"))
    held = grown.select("key", "tag", F.explode("tags").alias("other")).groupBy("key", "tag", "other").agg(F.count(F.lit(1)).alias("n"))
    sizes = held.where(F.col("other") == F.col("tag")).select("key", "tag", F.col("n").alias("size"))
    common = held.join(sizes.hint("merge"), ["key", "tag"]).where(F.col("n") == F.col("size")).groupBy("key", "tag", "size").agg(F.array_sort(F.collect_list("other")).alias("closed"))

    def smaller(tags: str) -> Column:
        return F.filter(tags, lambda tag: tag < F.col("tag"))

    first_way = common.where(smaller("closed") == smaller("key"))
    return grown.join(first_way.hint("merge"), ["key", "tag"]).select(F.col("closed").alias("key"), F.col("tag").alias("last"), "id", "tags", "size")


def shared_sets(sets: DataFrame, top: int) -> DataFrame:
    """``key, id``: the articles of every closed set of tags that has to be looked at."""
    members = sets.select(F.array().cast("array<int>").alias("key"), F.lit(-1).alias("last"), "id", "tags", F.lit(top + 2).cast("long").alias("size"))
    found = []
    while True:
        members = materialize(_grown(members.where(F.col("size") > top + 1)), "shared-tags")
        if members.isEmpty():
            break
        found.append(members.select("key", "id"))
    return reduce(DataFrame.unionByName, found) if found else members.select("key", "id")


def related_topics(cat: Catalog, top: int = 5) -> DataFrame:
    """``id, rank, related_id, shared``: up to ``top`` rows per article, most shared tags first."""
    sets = materialize(_tag_sets(cat), "tag-sets")
    keyed = shared_sets(sets, top)
    by_key = Window.partitionBy("key").orderBy("id")
    smallest = keyed.withColumn("_r", F.row_number().over(by_key)).where(F.col("_r") <= top + 1).select("key", F.col("id").alias("related_id"))
    candidates = keyed.join(smallest.hint("merge"), "key").where(F.col("id") != F.col("related_id")).select("id", "related_id").distinct()
    a_tags = sets.select("id", F.col("tags").alias("_ta"))
    b_tags = sets.select(F.col("id").alias("related_id"), F.col("tags").alias("_tb"))
    pairs = candidates.join(a_tags.hint("merge"), "id").join(b_tags.hint("merge"), "related_id").select(
        "id", "related_id", F.size(F.array_intersect("_ta", "_tb")).cast("long").alias("shared")
    )
    w = Window.partitionBy("id").orderBy(F.col("shared").desc(), F.col("related_id").asc())
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "id", "rank", "related_id", "shared"
    )


def tag_cooccurrence(cat: Catalog) -> DataFrame:
    """For every pair of live tags, how many published articles carry both.

    Pairs are formed within each article and counted before the shuffle, so a popular tag never
    joins its articles with each other.
    """
    firsts = _tag_sets(cat).select("tags", F.posexplode("tags").alias("_i", "tag_a"))
    rest = F.slice("tags", F.col("_i") + 2, F.size("tags"))
    counts = (
        firsts.select("tag_a", F.explode(rest).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    names = cat.tag.select("id", "name")
    return (
        counts.join(names.toDF("tag_a", "name_a"), "tag_a", "inner")
        .join(names.toDF("tag_b", "name_b"), "tag_b", "inner")
        .select("tag_a", "name_a", "tag_b", "name_b", "articles")
    )


def related_topics_by_pairs(cat: Catalog, top: int = 5) -> DataFrame:
    """Reference version over all sharing pairs; quadratic in a popular tag, for checking only."""
    sets = _tag_sets(cat)
    members = sets.select("id", F.explode("tags").alias("tag_id"))
    pairs = (
        members.join(members.withColumnRenamed("id", "related_id"), "tag_id", "inner")
        .where(F.col("id") != F.col("related_id"))
        .groupBy("id", "related_id")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    w = Window.partitionBy("id").orderBy(F.col("shared").desc(), F.col("related_id").asc())
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "id", "rank", "related_id", "shared"
    )
