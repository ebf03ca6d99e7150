"""Purges, article versions and altered pages on small catalogs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contentlake.operators import history, pages, purge, views
from contentlake.sources.tables import Catalog, read_table

from .builders import at, catalog, table, topic_row
from .conftest import data_dir


def _site(spark, **changed):
    rows = {
        "subject": [(1, "S", "s", "about", False), (2, "Empty", "e", "", False), (3, "Old", "o", "", True), (4, "Kept", "k", "", True)],
        "topic": [topic_row(1), topic_row(2, is_del=True), topic_row(3, subject_id=4), topic_row(4)],
        "topic_content": [(i, "md", f"<p>{i}</p>") for i in (1, 2, 3, 4)],
        "tag": [(1, "a", False), (2, "b", True), (3, "c", False)],
        "topic_tag": [(1, 1, False), (1, 2, False), (4, 1, True), (2, 1, False), (4, 3, False)],
        "admin_account": [(1, "root", "made up", True, True), (2, "ed", "made up", False, True), (3, "al", "made up", False, False)],
    }
    return catalog(spark, **rows | changed)


def test_a_purge_removes_what_hangs_on_deleted_rows(spark):
    site = _site(spark)
    blocks = table(spark, "hidden_blocks", [(f"k{i}", i, 0, "p", "c", at(0)) for i in (1, 2, 9)])
    change = purge.catalog_purge(site, blocks)
    assert sorted(map(tuple, change.outcomes.collect())) == [
        ("admin_account", "2"), ("hidden_blocks", "k2"), ("subject", "3"), ("tag", "2"), ("topic", "2"), ("topic_content", "2"),
        ("topic_tag", "1,2"), ("topic_tag", "2,1"), ("topic_tag", "4,1"),
    ]
    tables = dict(change.tables)
    left = tables.pop("hidden_blocks")
    purged = Catalog(**tables)
    assert purge.catalog_purge(purged, left).outcomes.count() == 0
    shown = [sorted(map(str, views.published_topics(cat).collect())) for cat in (site, purged)]
    assert shown[0] == shown[1] and len(shown[0]) == 2


def test_versions_start_when_something_changes(spark):
    day = lambda n: dt.date(2026, 1, n)
    states = [
        (1, "a", 1, "x", None), (1, "b", 1, "x", day(2)), (1, "b", 1, "x", day(3)), (1, "b", 1, "y", day(5)), (2, "n", 1, "x", day(5)),
    ]
    frame = spark.createDataFrame(states, "id long, title string, subject_id int, slug string, day date")
    constant = {name: F.lit("same") for name in ("summary", "author", "src", "md")} | {"tag_names": F.array(F.lit("t")), "is_del": F.lit(False)}
    versions = history.article_versions(frame.withColumns(constant))
    assert sorted((r.id, r.version, r.from_day, r.to_day, r.title, r.slug) for r in versions.collect() if r.from_day) == [
        (1, 2, day(2), day(5), "b", "x"), (1, 3, day(5), None, "b", "y"), (2, 1, day(5), None, "n", "x"),
    ]
    # An address changes hands during the fifth day, and views are judged by who held it when a day began.
    events = [(n, dt.datetime(2026, 1, d, 12, tzinfo=dt.timezone.utc), "s", "x") for n, d in enumerate((1, 2, 3, 5, 6))]
    counted = history.version_views(versions, table(spark, "subject", [(1, "S", "s", "", False)]), table(spark, "view_events", [*events, events[0]]))
    assert sorted(map(tuple, counted.collect())) == [(1, 1, 2), (1, 2, 2), (2, 1, 1)]


def test_only_pages_that_differ_are_built(spark):
    site = _site(spark)
    assert pages.altered_pages(site, site, site.topic.limit(0).select("id")).count() == 0
    assert pages.public_pages(site).groupBy(*pages.KEY).count().where("count > 1").count() == 0
    renamed = site.with_tables(
        topic=site.topic.withColumn("title", F.when(F.col("id") == 4, "new title").otherwise(F.col("title"))), tag=table(spark, "tag", [(1, "a", False), (3, "cc", False)])
    )
    found = {(r.kind, r.ref_id, r.path, r.change) for r in pages.altered_pages(site, renamed, site.topic.where("id = 1").select("id")).collect()}
    assert found == {
        ("topic", 1, "/topic/s/t-1", "changed"), ("topic", 4, "/topic/s/t-4", "changed"), ("subject", 1, "/subject/s", "changed"),
        ("tag", 3, "/tag/c", "gone"), ("tag", 3, "/tag/cc", "new"), ("index", 0, "/topic", "changed"), ("index", 0, "/tag", "changed"),
    }


def test_every_list_has_the_pages_that_its_rows_fill(spark):
    cat = Catalog.load(spark, data_dir("sf0.01"))
    built = pages.public_pages(cat).groupBy("kind", "ref_id", "path").count()
    published = views.published_ids(cat).groupBy(F.col("subject_id").cast("long").alias("ref_id")).count().collect()
    expected = {r.ref_id: -(-r["count"] // 30) for r in published}
    live = {r.id for r in read_table(spark, data_dir("sf0.01"), "subject").where("not is_del").collect()}
    assert {r.ref_id: r["count"] for r in built.where("kind = 'subject'").collect()} == {i: expected.get(i, 1) for i in live}
