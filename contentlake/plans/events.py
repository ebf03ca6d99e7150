"""Event-log jobs: counters, daily views, rankings, redemptions and session audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentlake.operators import approx, events, redemption, related, sessions, site_reports
from contentlake.session import fresh_dir, materialize
from contentlake.sources.tables import Catalog, read_table, table_path


def _cat_views(spark: SparkSession, tables_dir: str):
    return Catalog.load(spark, tables_dir), read_table(spark, tables_dir, "view_events")


def hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount hits, write the article table with the new counters, and return the counts."""
    cat, views = _cat_views(spark, tables_dir)
    counts = materialize(events.hit_counts(cat, views))
    folder = fresh_dir(spark, "hit_counts")
    events.topics_with_new_hits(cat, counts).write.mode("errorifexists").parquet(table_path(folder, "topic"))
    return counts


def hit_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter each counted view showed."""
    return events.hit_display(*_cat_views(spark, tables_dir))


def daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per published article and UTC day."""
    return events.daily_views(*_cat_views(spark, tables_dir))


def trending_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed published articles of each UTC day."""
    return events.trending_topics(*_cat_views(spark, tables_dir))


def tag_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted views per live tag over the published articles carrying it."""
    return events.tag_views(*_cat_views(spark, tables_dir))


def subject_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live series: published articles, stored hits and counted views."""
    return events.subject_views(*_cat_views(spark, tables_dir))


def late_view_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late view events arrive, per UTC day."""
    return events.late_view_report(read_table(spark, tables_dir, "view_events"))


def hot_topics_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavily read articles with estimated view counts, in one bounded pass."""
    return approx.hot_topics_approx(*_cat_views(spark, tables_dir))


def view_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of views per article, per series."""
    return approx.view_quantiles_approx(*_cat_views(spark, tables_dir))


def redeem_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand out blocks; requests that received nothing are written apart as errors."""
    requests = read_table(spark, tables_dir, "redeem_requests")
    handed = materialize(redemption.redeem_blocks(requests, read_table(spark, tables_dir, "hidden_blocks")))
    redemption.redeem_errors(requests, handed).write.mode("errorifexists").parquet(fresh_dir(spark, "redeem_errors"))
    return handed


def redemption_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article: hidden blocks issued, redeemed in time, and unredeemed."""
    return redemption.redemption_rates(read_table(spark, tables_dir, "redeem_requests"), read_table(spark, tables_dir, "hidden_blocks"))


def session_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each back-office request with its session status."""
    return sessions.session_audit(read_table(spark, tables_dir, "admin_requests"))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per login: who, when, requests served, and how it ended."""
    return sessions.session_summary(read_table(spark, tables_dir, "admin_requests"))


def article_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who opened and saved each article in the back office."""
    return sessions.article_editors(read_table(spark, tables_dir, "admin_requests"))


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested permalinks that show no article, with the reason and views."""
    return site_reports.broken_links(*_cat_views(spark, tables_dir))


def author_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: published articles, stored hits, counted views, top article."""
    return site_reports.author_views(*_cat_views(spark, tables_dir))


def related_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each published article, the five published articles sharing most live tags."""
    return related.related_topics(Catalog.load(spark, tables_dir))


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many published articles carry each pair of live tags."""
    return related.tag_cooccurrence(Catalog.load(spark, tables_dir))
