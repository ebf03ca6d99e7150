"""Cases that once went wrong: reader switches, odd input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from contentlake.functions.text import matches, to_int
from contentlake.operators import constraints, sessions
from contentlake.plans import catalog, changes
from contentlake.sources.tables import Catalog, StaleCatalog, current_version, switch_readers
from tests.builders import at, table
from tests.conftest import data_dir


def test_changes_in_a_row_keep_each_other(spark, tmp_path):
    tables_dir, store = data_dir("sf0.001"), str(tmp_path / "store")
    before = Catalog.load(spark, tables_dir)
    made = changes.publish_topics(spark, tables_dir, store).where("status = 'ok'").count()
    assert made and Catalog.load_current(spark, store).topic.count() == before.topic.count() + made
    added = changes.tag_create(spark, tables_dir, store).where("status = 'ok'").count()
    tags = Catalog.load_current(spark, store).tag.count()
    assert tags >= before.tag.count() + added
    changes.revise_topics(spark, tables_dir, store)
    after = Catalog.load_current(spark, store)
    assert after.topic.count() == before.topic.count() + made and after.tag.count() >= tags
    assert constraints.constraint_report(after).count() == 0


def test_a_job_that_another_overtook_is_refused(spark, tmp_path):
    switch_readers(spark, str(tmp_path), 0, {"tag": "a"})
    with pytest.raises(StaleCatalog):
        switch_readers(spark, str(tmp_path), 0, {"tag": "b"})
    switch_readers(spark, str(tmp_path), 1, {"tag": "c"})
    assert current_version(spark, str(tmp_path)) == (2, {"tag": "c"})


def test_manifest_of_a_site_without_articles(spark, tmp_path):
    cat = Catalog.load(spark, data_dir("sf0.001"))
    cat.with_tables(topic=cat.topic.limit(0)).write(str(tmp_path))
    assert catalog.page_manifest(spark, str(tmp_path)).collect() == []


def test_search_folds_case_and_numbers_are_plain(spark):
    names = spark.createDataFrame([("ΟΔΟΣΑ",), ("οδος",), ("a.b",), ("1\n",), ("12",)], "name string")
    found = lambda keyword: {r.name for r in names.where(matches(F.col("name"), keyword, ignore_case=True)).collect()}
    assert found("ΟΔΟΣ") == {"ΟΔΟΣΑ", "οδος"}
    assert found("A.") == {"a.b"} and found("1_") == {"1\n", "12"}
    assert [r[0] for r in names.select(to_int(F.col("name"))).collect()] == [None, None, None, None, 12]


def test_a_token_logged_out_many_times(spark):
    # The token, the cookies and the username are made up for the test.
    log = [(0, at(0), "POST", "/login", None, "ed", "tok")]
    log += [(k, at(k / 10), "GET", "/admin/topic/edit/7", "site_session=tok", None, None) for k in range(1, 2001)]
    log += [(k + 5000, at(100 + k / 10), "GET", "/logout", "site_session=tok", None, None) for k in range(2000)]
    requests = table(spark, "admin_requests", log)
    statuses = {r.status: r["count"] for r in sessions.session_audit(requests).groupBy("status").count().collect()}
    assert statuses == {"valid": 999, "logged_out": 1001}
    closed = sessions.closed_logins(sessions.logins(requests), sessions.logouts(requests)).collect()
    assert [(r.token, r.closed_at.second) for r in closed] == [("tok", 40)]
    assert [(r.topic_id, r.username, r.opened, r.saved) for r in sessions.article_editors(requests).collect()] == [(7, "ed", 999, 0)]
