"""Public and back-office listings: feeds, indexes, searches, per-group pages and counts.

Every paged listing is a total order (ids are unique) cut by :func:`paginate`. Searches turn
their keyword into a LIKE pattern (see :func:`contentlake.functions.text.like_pattern`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake import PAGE_SIZE
from contentlake.functions.ranking import bucketed_row_number
from contentlake.functions.text import matches
from contentlake.operators.paging import Page, page_positions, paginate
from contentlake.operators.views import _published_base, topic_subject_list, topic_tag_arrays
from contentlake.session import materialize
from contentlake.sources.tables import Catalog

LISTING_COLUMNS = ["id", "title", "slug", "subject_slug", "subject_name", "summary", "tag_names"]
PAGE_COLUMNS = ["pos", "total_records", "total_pages"]


def published_listing(cat: Catalog, only_ids: DataFrame | None = None) -> DataFrame:
    """Published articles in listing form, optionally restricted to the ids in ``only_ids``.

    The restriction is applied to the links before tags are aggregated, so a listing of one
    series or one tag aggregates only the tags of its own articles.
    """
    base = _published_base(cat)
    links = cat.topic_tag
    if only_ids is not None:
        base = base.join(only_ids, "id", "left_semi")
        links = links.join(base.select(F.col("id").alias("topic_id")), "topic_id", "left_semi")
    arrays = topic_tag_arrays(links, cat.tag).select(F.col("topic_id").alias("id"), "tag_names")
    return base.join(arrays, "id", "left").select(*LISTING_COLUMNS)


def _paged(df: DataFrame, order, page: int, columns: list[str]) -> DataFrame:
    return paginate(df, order, page).rows.select(*columns, *PAGE_COLUMNS)


def listing_page(cat: Catalog, only_ids: DataFrame | None, order, page: int) -> Page:
    """One page of published articles in listing form.

    The page is cut from the tag-free listing first; tags are then aggregated only for the page's
    (at most ``PAGE_SIZE``) articles, so a listing of a very popular tag or series never
    aggregates the tags of all its articles.
    """
    base = _published_base(cat)
    if only_ids is not None:
        base = base.join(only_ids, "id", "left_semi")
    base = base.select("id", "title", "slug", "subject_slug", "subject_name", "summary")
    cut = paginate(base, order, page)
    # At most one page of rows: written once, so the listing is scanned once for the page.
    page_rows = materialize(cut.rows, "listing-page")
    links = cat.topic_tag.join(page_rows.select(F.col("id").alias("topic_id")), "topic_id", "left_semi")
    arrays = topic_tag_arrays(links, cat.tag).select(F.col("topic_id").alias("id"), "tag_names")
    rows = page_rows.join(arrays, "id", "left").select(*LISTING_COLUMNS, *PAGE_COLUMNS)
    return Page(rows=rows, totals=cut.totals)


def topic_feed_page(cat: Catalog, page: int = 0) -> Page:
    """Site-wide feed of published articles, newest id first."""
    return listing_page(cat, None, [F.col("id").desc()], page)


def topic_feed(cat: Catalog, page: int = 0) -> DataFrame:
    return topic_feed_page(cat, page).rows


def subject_index(cat: Catalog, page: int = 0) -> DataFrame:
    """Live series with summaries, highest id first, one page."""
    live = cat.subject.where(~F.col("is_del")).select("id", "name", "slug", "summary", "is_del")
    return _paged(live, [F.col("id").desc()], page, ["id", "name", "slug", "summary", "is_del"])


def subject_options(cat: Catalog) -> DataFrame:
    """All live series, highest id first, with their rank ``pos``; no limit.

    The series table grows slowly, but the rank is still computed with a range-partitioned
    sort rather than one global window.
    """
    live = cat.subject.where(~F.col("is_del")).select("id", "name", "slug", "is_del")
    return _rank_all(live, F.col("id").desc(), "id", descending=True).select("id", "name", "slug", "is_del", "pos")


def _rank_all(df: DataFrame, order, id_col: str, descending: bool = False) -> DataFrame:
    key = F.col(id_col)
    bucket = F.floor((-key if descending else key) / 4096)
    return bucketed_row_number(df, [], [order], bucket, out_col="pos")


def tag_index(cat: Catalog, limit: int = 255) -> DataFrame:
    """The first ``limit`` live tags in ascending id order, with ``pos``."""
    live = cat.tag.where(~F.col("is_del")).select("id", "name")
    top = live.orderBy("id").limit(limit)
    return top.withColumn("pos", F.row_number().over(Window.orderBy("id")).cast("int"))


def subject_search(cat: Catalog, keyword: str = "", is_del: bool = False, page: int = 0) -> DataFrame:
    """Series whose name matches the keyword case-sensitively."""
    rows = cat.subject.where((F.col("is_del") == F.lit(is_del)) & matches(F.col("name"), keyword))
    return _paged(rows.select("id", "name", "slug", "is_del"), [F.col("id").desc()], page, ["id", "name", "slug", "is_del"])


def tag_search(cat: Catalog, keyword: str = "", is_del: bool = False, page: int = 0) -> DataFrame:
    """Tags whose name matches the keyword ignoring case."""
    rows = cat.tag.where((F.col("is_del") == F.lit(is_del)) & matches(F.col("name"), keyword, ignore_case=True))
    return _paged(rows.select("id", "name", "is_del"), [F.col("id").desc()], page, ["id", "name", "is_del"])


def admin_search(cat: Catalog, keyword: str = "", is_del: bool = False, page: int = 0) -> DataFrame:
    """Accounts whose username matches the keyword ignoring case; never the password."""
    rows = cat.admin_account.where(
        (F.col("is_del") == F.lit(is_del)) & matches(F.col("username"), keyword, ignore_case=True)
    ).select("id", "username", "is_sys", "is_del")
    return _paged(rows, [F.col("id").desc()], page, ["id", "username", "is_sys", "is_del"])


def topic_search(cat: Catalog, keyword: str = "", is_del: bool = False, page: int = 0) -> DataFrame:
    """Articles of live series whose title or series name matches case-sensitively."""
    rows = topic_subject_list(cat).where(
        ~F.col("subject_is_del")
        & (F.col("is_del") == F.lit(is_del))
        & (matches(F.col("title"), keyword) | matches(F.col("subject_name"), keyword))
    )
    cols = ["id", "title", "slug", "subject_id", "subject_name", "subject_slug", "is_del"]
    return _paged(rows.select(*cols), [F.col("id").desc()], page, cols)


def topics_by_subject(cat: Catalog, subject_slug: str, page: int = 0) -> DataFrame:
    """One page of a live series' published articles, oldest id first."""
    ids = (
        cat.subject.where(~F.col("is_del") & (F.col("slug") == F.lit(subject_slug)))
        .select(F.col("id").alias("subject_id"))
        .join(cat.topic.select("id", "subject_id"), "subject_id", "inner")
        .select("id")
    )
    return listing_page(cat, ids, [F.col("id").asc()], page).rows


def topics_by_tag(cat: Catalog, name: str, page: int = 0) -> DataFrame:
    """One page of published articles carrying the live tag ``name``, with all their live tags."""
    tag_ids = cat.tag.where(~F.col("is_del") & (F.col("name") == F.lit(name))).select(F.col("id").alias("tag_id"))
    ids = (
        cat.topic_tag.where(~F.col("is_del"))
        .join(tag_ids, "tag_id", "left_semi")
        .select(F.col("topic_id").alias("id"))
        .distinct()
    )
    return listing_page(cat, ids, [F.col("id").asc()], page).rows


def _listing_memberships(cat: Catalog) -> DataFrame:
    """``(kind, group_name, id)`` for every published article in every series and tag listing."""
    published = _published_base(cat).select("id", "subject_slug")
    by_subject = published.select(F.lit("subject").alias("kind"), F.col("subject_slug").alias("group_name"), "id")
    live_tags = cat.tag.where(~F.col("is_del")).select(F.col("id").alias("tag_id"), F.col("name").alias("group_name"))
    links = cat.topic_tag.where(~F.col("is_del")).select(F.col("topic_id").alias("id"), "tag_id").distinct()
    by_tag = (
        links.join(live_tags, "tag_id", "inner")
        .join(published.select("id"), "id", "left_semi")
        .select(F.lit("tag").alias("kind"), "group_name", "id")
    )
    return by_subject.unionByName(by_tag)


def page_manifest(cat: Catalog, size: int = PAGE_SIZE) -> DataFrame:
    """Every published article's page in every series and tag listing, all groups at once."""
    placed = page_positions(_listing_memberships(cat), ["kind", "group_name"], "id", size)
    return placed.select("kind", "group_name", "id", "page", "pos", "total_records", "total_pages")


def write_page_manifest(manifest: DataFrame, path: str) -> None:
    """Store the manifest partitioned by kind, the layout public listings are served from."""
    manifest.write.mode("errorifexists").partitionBy("kind").parquet(path)


def filtered_count(cat: Catalog) -> DataFrame:
    """Row counts behind each listing: published per live series and per live tag, live per table."""
    live_subjects = cat.subject.where(~F.col("is_del")).select(F.col("slug").alias("name")).distinct()
    live_tags = cat.tag.where(~F.col("is_del")).select(F.col("name")).distinct()
    members = _listing_memberships(cat)
    counts = members.groupBy("kind", "group_name").agg(F.count(F.lit(1)).alias("n"))
    subj = (
        live_subjects.join(counts.where(F.col("kind") == "subject").select(F.col("group_name").alias("name"), "n"), "name", "left")
        .select(F.lit("subject").alias("scope"), "name", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )
    tags = (
        live_tags.join(counts.where(F.col("kind") == "tag").select(F.col("group_name").alias("name"), "n"), "name", "left")
        .select(F.lit("tag").alias("scope"), "name", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )
    tables = None
    for name, df in (("subject", cat.subject), ("tag", cat.tag), ("admin_account", cat.admin_account), ("topic", cat.topic)):
        one = df.where(~F.col("is_del")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("table").alias("scope"), F.lit(name).alias("name"), "n"
        )
        tables = one if tables is None else tables.unionByName(one)
    return subj.unionByName(tags).unionByName(tables)


def permalinks(cat: Catalog) -> DataFrame:
    """Public links of published articles, live series and live tags."""
    topics = _published_base(cat).select(
        F.lit("topic").alias("kind"), F.col("id").cast("long").alias("ref_id"),
        F.concat(F.lit("/topic/"), F.col("subject_slug"), F.lit("/"), F.col("slug")).alias("path"),
    )
    subjects = cat.subject.where(~F.col("is_del")).select(
        F.lit("subject").alias("kind"), F.col("id").cast("long").alias("ref_id"),
        F.concat(F.lit("/subject/"), F.col("slug")).alias("path"),
    )
    tags = cat.tag.where(~F.col("is_del")).select(
        F.lit("tag").alias("kind"), F.col("id").cast("long").alias("ref_id"),
        F.concat(F.lit("/tag/"), F.col("name")).alias("path"),
    )
    return topics.unionByName(subjects).unionByName(tags)
