"""Each catalog and event job returns exactly the rows of its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from contentlake.operators import catalog_sql, changes_sql, events_sql
from contentlake.plans import catalog, changes, content, events
from tests.conftest import data_dir, duck_over, rows_of

CASES = {
    "topic_tag_arrays": (catalog.topic_tag_arrays, catalog_sql.TOPIC_TAG_ARRAYS_SQL),
    "topic_subject_list": (catalog.topic_subject_list, catalog_sql.TOPIC_SUBJECT_LIST_SQL),
    "topic_list_with_tags": (catalog.topic_list_with_tags, catalog_sql.TOPIC_LIST_WITH_TAGS_SQL),
    "topic_edit_view": (catalog.topic_edit_view, catalog_sql.TOPIC_EDIT_VIEW_SQL),
    "published_topics": (catalog.published_topics, catalog_sql.PUBLISHED_TOPICS_SQL),
    "published_excerpts": (catalog.published_excerpts, catalog_sql.PUBLISHED_EXCERPTS_SQL),
    "topic_detail": (catalog.topic_detail, catalog_sql.TOPIC_DETAIL_SQL),
    "paginate": (catalog.paginate, catalog_sql.TOPIC_FEED_SQL),
    "topic_feed": (catalog.topic_feed, catalog_sql.TOPIC_FEED_SQL),
    "subject_index": (catalog.subject_index, catalog_sql.SUBJECT_INDEX_SQL),
    "subject_options": (catalog.subject_options, catalog_sql.SUBJECT_OPTIONS_SQL),
    "tag_index": (catalog.tag_index, catalog_sql.TAG_INDEX_SQL),
    "subject_search": (catalog.subject_search, catalog_sql.SUBJECT_SEARCH_SQL),
    "tag_search": (catalog.tag_search, catalog_sql.TAG_SEARCH_SQL),
    "admin_search": (catalog.admin_search, catalog_sql.ADMIN_SEARCH_SQL),
    "topic_search": (catalog.topic_search, catalog_sql.TOPIC_SEARCH_SQL),
    "topics_by_subject": (catalog.topics_by_subject, catalog_sql.TOPICS_BY_SUBJECT_SQL),
    "topics_by_tag": (catalog.topics_by_tag, catalog_sql.TOPICS_BY_TAG_SQL),
    "page_manifest": (catalog.page_manifest, catalog_sql.PAGE_MANIFEST_SQL),
    "filtered_count": (catalog.filtered_count, catalog_sql.FILTERED_COUNT_SQL),
    "permalinks": (catalog.permalinks, catalog_sql.PERMALINKS_SQL),
    "subject_lookup": (catalog.subject_lookup, catalog_sql.SUBJECT_LOOKUP_SQL),
    "tag_lookup": (catalog.tag_lookup, catalog_sql.TAG_LOOKUP_SQL),
    "admin_lookup": (catalog.admin_lookup, catalog_sql.ADMIN_LOOKUP_SQL),
    "topic_edit_lookup": (catalog.topic_edit_lookup, catalog_sql.TOPIC_EDIT_LOOKUP_SQL),
    "topic_detail_lookup": (catalog.topic_detail_lookup, catalog_sql.TOPIC_DETAIL_LOOKUP_SQL),
    "key_exists": (catalog.key_exists, catalog_sql.KEY_EXISTS_SQL),
    "table_scan": (catalog.table_scan, catalog_sql.TABLE_SCAN_SQL),
    "tags_split": (catalog.tags_split, catalog_sql.TAGS_SPLIT_SQL),
    "tags_join": (catalog.tags_join, catalog_sql.TAGS_JOIN_SQL),
    "dateline_format": (catalog.dateline_format, catalog_sql.DATELINE_FORMAT_SQL),
    "cookie_value": (catalog.cookie_value, events_sql.COOKIE_VALUE_SQL),
    "hit_counts": (events.hit_counts, events_sql.HIT_COUNTS_SQL),
    "hit_display": (events.hit_display, events_sql.HIT_DISPLAY_SQL),
    "daily_views": (events.daily_views, events_sql.DAILY_VIEWS_SQL),
    "trending_topics": (events.trending_topics, events_sql.TRENDING_TOPICS_SQL),
    "tag_views": (events.tag_views, events_sql.TAG_VIEWS_SQL),
    "subject_views": (events.subject_views, events_sql.SUBJECT_VIEWS_SQL),
    "late_view_report": (events.late_view_report, events_sql.LATE_VIEW_REPORT_SQL),
    "redeem_blocks": (events.redeem_blocks, events_sql.REDEEM_BLOCKS_SQL),
    "redemption_rates": (events.redemption_rates, events_sql.REDEMPTION_RATES_SQL),
    "session_audit": (events.session_audit, events_sql.SESSION_AUDIT_SQL),
    "session_summary": (events.session_summary, events_sql.SESSION_SUMMARY_SQL),
    "extract_blocks": (content.extract_blocks, events_sql.EXTRACT_BLOCKS_SQL),
    "sample_blocks": (content.sample_blocks, events_sql.SAMPLE_BLOCKS_SQL),
    "author_views": (events.author_views, events_sql.AUTHOR_VIEWS_SQL),
    "article_editors": (events.article_editors, events_sql.ARTICLE_EDITORS_SQL),
    "tag_cooccurrence": (events.tag_cooccurrence, catalog_sql.TAG_COOCCURRENCE_SQL),
    "target_lookup": (catalog.target_lookup, catalog_sql.TARGET_LOOKUP_SQL),
    "change_ingest": (changes.change_ingest, changes_sql.CHANGE_INGEST_SQL),
    "quarantine_changes": (changes.quarantine_changes, changes_sql.QUARANTINE_CHANGES_SQL),
    "assign_ids": (changes.assign_ids, changes_sql.ASSIGN_IDS_SQL),
    "tag_upsert": (changes.tag_upsert, changes_sql.TAG_UPSERT_SQL),
    "topic_tag_link": (changes.topic_tag_link, changes_sql.TOPIC_TAG_LINK_SQL),
    "topic_tag_replace": (changes.topic_tag_replace, changes_sql.TOPIC_TAG_REPLACE_SQL),
    "soft_delete": (changes.soft_delete, changes_sql.SOFT_DELETE_SQL),
    "admin_soft_delete": (changes.admin_soft_delete, changes_sql.ADMIN_SOFT_DELETE_SQL),
    "topic_soft_delete": (changes.topic_soft_delete, changes_sql.TOPIC_SOFT_DELETE_SQL),
    "publish_topics": (changes.publish_topics, changes_sql.PUBLISH_TOPICS_SQL),
    "revise_topics": (changes.revise_topics, changes_sql.REVISE_TOPICS_SQL),
    "subject_create": (changes.subject_create, changes_sql.SUBJECT_CREATE_SQL),
    "tag_create": (changes.tag_create, changes_sql.TAG_CREATE_SQL),
    "admin_create": (changes.admin_create, changes_sql.ADMIN_CREATE_SQL),
    "subject_update": (changes.subject_update, changes_sql.SUBJECT_UPDATE_SQL),
    "tag_rename": (changes.tag_rename, changes_sql.TAG_RENAME_SQL),
    "admin_update": (changes.admin_update, changes_sql.ADMIN_UPDATE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, data_dir(folder))
    expected = duck_over(data_dir(folder)).execute(sql)
    assert [d[0] for d in expected.description] == got.columns
    assert rows_of(got.collect()) == rows_of(expected.fetchall())
