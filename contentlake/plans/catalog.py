"""Catalog read jobs: views, listings, searches, lookups and field jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.operators import fields, listings, lookups, searches, views, word_index
from contentlake.operators import tag_suggestions as suggestions
from contentlake.session import fresh_dir
from contentlake.sources.tables import Catalog, read_table


def _cat(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog.load(spark, tables_dir)


def published_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published articles with series, live tags and stored summary."""
    return views.published_topics(_cat(spark, tables_dir))


def topic_tag_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article, aligned live tag ids and names ordered by tag id."""
    cat = _cat(spark, tables_dir)
    return views.topic_tag_arrays(cat.topic_tag, cat.tag)


def topic_subject_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article with its series, deleted rows and both flags kept."""
    return views.topic_subject_list(_cat(spark, tables_dir))


def topic_list_with_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every article with its series and live tag arrays (null when none)."""
    return views.topic_list_with_tags(_cat(spark, tables_dir))


def topic_edit_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that have a body, in editable form."""
    return views.topic_edit_view(_cat(spark, tables_dir))


def published_excerpts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published articles summarized by the first 200 characters of their Markdown."""
    return views.published_excerpts(_cat(spark, tables_dir))


def topic_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published articles as the article page shows them."""
    return views.topic_detail(_cat(spark, tables_dir))


def paginate(spark: SparkSession, tables_dir: str, page: int = 0) -> DataFrame:
    """Page ``page`` of the published listing in descending id order, with totals."""
    return listings.topic_feed(_cat(spark, tables_dir), page)


def topic_feed(spark: SparkSession, tables_dir: str, page: int = 0) -> DataFrame:
    """One page of the site-wide feed, newest id first."""
    return listings.topic_feed(_cat(spark, tables_dir), page)


def subject_index(spark: SparkSession, tables_dir: str, page: int = 0) -> DataFrame:
    """One page of live series with summaries, highest id first."""
    return listings.subject_index(_cat(spark, tables_dir), page)


def subject_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All live series, highest id first, with their rank."""
    return listings.subject_options(_cat(spark, tables_dir))


def tag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 255 live tags in ascending id order."""
    return listings.tag_index(_cat(spark, tables_dir))


def subject_search(spark: SparkSession, tables_dir: str, keyword: str = "", is_del: bool = False, page: int = 0) -> DataFrame:
    """Series whose name matches the keyword (case-sensitive), one page."""
    return listings.subject_search(_cat(spark, tables_dir), keyword, is_del, page)


def tag_search(spark: SparkSession, tables_dir: str, keyword: str = "", is_del: bool = False, page: int = 0) -> DataFrame:
    """Tags whose name matches the keyword ignoring case, one page."""
    return listings.tag_search(_cat(spark, tables_dir), keyword, is_del, page)


def admin_search(spark: SparkSession, tables_dir: str, keyword: str = "", is_del: bool = False, page: int = 0) -> DataFrame:
    """Accounts whose username matches the keyword ignoring case, one page; no passwords."""
    return listings.admin_search(_cat(spark, tables_dir), keyword, is_del, page)


def topic_search(spark: SparkSession, tables_dir: str, keyword: str = "", is_del: bool = False, page: int = 0) -> DataFrame:
    """Articles of live series whose title or series name matches, one page."""
    return listings.topic_search(_cat(spark, tables_dir), keyword, is_del, page)


def topics_by_subject(spark: SparkSession, tables_dir: str, subject_slug: str = "systems-programming", page: int = 0) -> DataFrame:
    """One page of a live series' published articles, oldest id first."""
    return listings.topics_by_subject(_cat(spark, tables_dir), subject_slug, page)


def topics_by_tag(spark: SparkSession, tables_dir: str, name: str = "async", page: int = 0) -> DataFrame:
    """One page of published articles carrying a live tag, with all their tags."""
    return listings.topics_by_tag(_cat(spark, tables_dir), name, page)


def page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the manifest, store it partitioned by kind, and return the stored rows."""
    folder = fresh_dir(spark, "page_manifest")
    manifest = listings.page_manifest(_cat(spark, tables_dir))
    listings.write_page_manifest(manifest, folder)
    stored = spark.read.schema(manifest.schema).parquet(folder)  # no file tells the schema if nothing is published
    return stored.select("kind", "group_name", "id", "page", "pos", "total_records", "total_pages")


def filtered_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts behind each listing: per live series, per live tag, per table."""
    return listings.filtered_count(_cat(spark, tables_dir))


def permalinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public links of published articles, live series and live tags."""
    return listings.permalinks(_cat(spark, tables_dir))


def subject_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series slugs seen in the view log, resolved to live series."""
    return lookups.subject_lookup(_cat(spark, tables_dir), read_table(spark, tables_dir, "view_events"))


def tag_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag names typed in article requests, resolved to live tags."""
    return lookups.tag_lookup(_cat(spark, tables_dir), read_table(spark, tables_dir, "topic_changes"))


def admin_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames used at login, resolved to live accounts."""
    return lookups.admin_lookup(_cat(spark, tables_dir), read_table(spark, tables_dir, "admin_requests"))


def topic_edit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit view of every article named by an update request."""
    return lookups.topic_edit_lookup(_cat(spark, tables_dir), read_table(spark, tables_dir, "topic_changes"))


def topic_detail_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permalinks of the view log, resolved to article page rows."""
    return lookups.topic_detail_lookup(_cat(spark, tables_dir), read_table(spark, tables_dir, "view_events"))


def target_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id of the back-office change log resolved to its row, deleted or not."""
    return lookups.target_lookup(_cat(spark, tables_dir), read_table(spark, tables_dir, "catalog_changes"))


def key_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each requested series slug or tag name is held by another row."""
    return lookups.key_exists(_cat(spark, tables_dir), read_table(spark, tables_dir, "catalog_changes"))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live articles of series 1..20: id, title, subject_id, dateline."""
    topic = read_table(spark, tables_dir, "topic")
    return fields.table_scan(topic, ["id", "title", "subject_id", "dateline"], ~F.col("is_del") & (F.col("subject_id") <= 20))


def tags_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comma-separated tag piece of every article request, kept exactly."""
    return fields.tags_split(read_table(spark, tables_dir, "topic_changes"))


def tags_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's live tag names joined with commas."""
    return fields.tags_join(_cat(spark, tables_dir))


def dateline_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's publication time as wall-clock text in the site zone."""
    return fields.dateline_format(read_table(spark, tables_dir, "topic"))


def cookie_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session cookie value of each logged back-office request."""
    return fields.cookie_values(read_table(spark, tables_dir, "admin_requests"))


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published listing rows encoded as JSON, decoded, and checked for loss."""
    return fields.json_roundtrip(_cat(spark, tables_dir))


def topic_search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search of the search log with the page that it asked for."""
    return searches.answer_searches(_cat(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def _stored_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fresh_dir(spark, "word-index")
    word_index.write_word_index(word_index.word_index(_cat(spark, tables_dir)), path)
    return word_index.read_word_index(spark, path)


def article_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every published article, stored so that one word's rows can be read alone."""
    return _stored_word_index(spark, tables_dir)


def content_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published articles that hold the words of each article search, best matches first."""
    index = _stored_word_index(spark, tables_dir)
    return word_index.content_search(_cat(spark, tables_dir), index, read_table(spark, tables_dir, "search_requests"))


def tag_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live tags that the text of a published article names but that it doesn't carry."""
    return suggestions.tag_suggestions(_cat(spark, tables_dir))
