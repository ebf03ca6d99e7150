"""The public pages of a catalog, and which of them a change alters.

Every page is one JSON document: an article as its page shows it, or up to 30 rows of a list. Two catalogs are
compared page by page, so only pages that visitors would see differently need to be built again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake import PAGE_SIZE
from contentlake.operators.listings import permalinks, published_listing, tag_index
from contentlake.operators.paging import page_positions
from contentlake.operators.views import topic_detail
from contentlake.sources.tables import Catalog

KEY = ["kind", "ref_id", "path", "page"]
INDEX_PATHS = {"topic": "/topic", "subject": "/subject", "tag": "/tag"}


def _document(*columns: str | Column) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _list_pages(members: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """``kind, ref_id, page, rows, total_pages`` of every list, given its rows as ``kind, ref_id, position, row``."""
    placed = page_positions(members, ["kind", "ref_id"], "position", size)
    grouped = placed.groupBy("kind", "ref_id", "page").agg(F.sort_array(F.collect_list(F.struct("pos", "row"))).alias("_rows"), F.first("total_pages").alias("total_pages"))
    return grouped.select("kind", "ref_id", "page", F.col("_rows.row").alias("rows"), "total_pages")


def public_pages(cat: Catalog) -> DataFrame:
    """``kind, ref_id, path, page, content`` of every public page.

    There is a page for each published article, and there are the pages of each live series and tag, of the feed and
    of the indexes of series and tags. A list without rows has one empty page.
    """
    links = permalinks(cat)
    detail = topic_detail(cat).drop("hit")
    articles = detail.select(F.lit("topic").alias("kind"), F.col("id").alias("ref_id"), F.lit(0).alias("page"), _document(*detail.columns).alias("content"))

    listing = published_listing(cat)
    rows = listing.select("id", _document(*listing.columns).alias("row"))
    by_series = cat.topic.select(F.lit("subject").alias("kind"), F.col("subject_id").cast("long").alias("ref_id"), "id", F.col("id").alias("position"))
    by_tag = cat.topic_tag.where("not is_del").select("tag_id", "topic_id").distinct().select(
        F.lit("tag").alias("kind"), F.col("tag_id").cast("long").alias("ref_id"), F.col("topic_id").alias("id"), F.col("topic_id").alias("position")
    )
    feed = cat.topic.select(F.lit("topic index").alias("kind"), F.lit(0).cast("long").alias("ref_id"), "id", (-F.col("id")).alias("position"))
    in_lists = by_series.unionByName(by_tag).unionByName(feed).join(rows, "id").drop("id")
    series = cat.subject.where("not is_del").select(
        F.lit("subject index").alias("kind"), F.lit(0).cast("long").alias("ref_id"), (-F.col("id")).cast("long").alias("position"), _document("id", "name", "slug", "summary").alias("row")
    )
    first_tags = tag_index(cat)
    tags = first_tags.select(F.col("id"), _document("id", "name").alias("row")).agg(F.sort_array(F.collect_list(F.struct("id", "row")))["row"].alias("rows")).select(
        F.lit("tag index").alias("kind"), F.lit(0).cast("long").alias("ref_id"), F.lit(0).alias("page"), "rows", F.lit(1).cast("long").alias("total_pages")
    )
    filled = _list_pages(in_lists.unionByName(series)).unionByName(tags)

    heads = cat.subject.where("not is_del").select(F.lit("subject").alias("kind"), F.col("id").cast("long").alias("ref_id"), _document("name", "summary").alias("head"))
    lists = links.where("kind <> 'topic'").join(heads, ["kind", "ref_id"], "left")
    spark = cat.subject.sparkSession
    indexes = spark.createDataFrame([(f"{kind} index", 0, path, None) for kind, path in INDEX_PATHS.items()], "kind string, ref_id long, path string, head string")
    shown = lists.unionByName(indexes).join(filled, ["kind", "ref_id"], "left").select(
        F.when(F.col("kind").endswith(" index"), "index").otherwise(F.col("kind")).alias("kind"), "ref_id", "path", F.coalesce("page", F.lit(0)).alias("page"),
        _document("head", "rows", "total_pages").alias("content"),
    )
    return articles.join(links, ["kind", "ref_id"]).select(*KEY, "content").unionByName(shown)


def altered_pages(before: Catalog, after: Catalog, rewritten: DataFrame) -> DataFrame:
    """``kind, ref_id, path, page, change, content`` of pages that are ``new``, ``changed`` or ``gone`` (without content).

    Articles in ``rewritten`` (``id``) count as changed, whatever they look like.
    """
    old = public_pages(before).select(*KEY, F.sha2("content", 256).alias("_old"))
    touched = rewritten.select(F.lit("topic").alias("kind"), F.col("id").alias("ref_id"), F.lit(True).alias("_touched")).distinct()
    both = public_pages(after).join(old, KEY, "full").join(touched, ["kind", "ref_id"], "left")
    change = (
        F.when(F.col("_old").isNull(), "new").when(F.col("content").isNull(), "gone")
        .when((F.sha2("content", 256) != F.col("_old")) | F.col("_touched").isNotNull(), "changed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(*KEY, "change", "content")
