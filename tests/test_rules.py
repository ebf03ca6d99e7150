"""Semantic rules of the catalog jobs, on small hand-built tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from contentlake.functions.text import cookie_value, dateline_text, like_pattern, within_limit
from contentlake.operators import changes, listings, views
from contentlake.operators.paging import paginate
from tests.builders import at, catalog, table, topic_row

SUBJECTS = [(1, "Systems", "systems", "", False), (2, "Gone", "gone", "old", True)]


def test_untagged_articles_keep_null_arrays(spark):
    cat = catalog(
        spark,
        subject=SUBJECTS,
        topic=[topic_row(1), topic_row(2), topic_row(3)],
        topic_content=[(1, "m", "h"), (2, "m", "h"), (3, "m", "h")],
        tag=[(1, "a", False), (2, "dead", True)],
        topic_tag=[(1, 1, False), (2, 2, False), (3, 1, True)],
    )
    rows = {r.id: r.tag_names for r in views.published_topics(cat).collect()}
    assert rows == {1: ["a"], 2: None, 3: None}
    from contentlake.operators.fields import tags_join

    assert {r.id: r.tags for r in tags_join(cat).collect()} == {1: "a", 2: "", 3: ""}


def test_tag_arrays_are_ordered_by_id_and_aligned(spark):
    cat = catalog(
        spark,
        tag=[(3, "c", False), (1, "a", False), (2, "b", False)],
        topic_tag=[(7, 3, False), (7, 1, False), (7, 2, False), (7, 2, False)],  # a repeated link row
    )
    row = views.topic_tag_arrays(cat.topic_tag, cat.tag).collect()[0]
    assert row.tag_ids == [1, 2, 3] and row.tag_names == ["a", "b", "c"]


def test_like_pattern_escapes():
    assert like_pattern("a_c") == "%a_c%"
    assert like_pattern("a\\_c") == "%a\\_c%"
    assert like_pattern("\\a") == "%a%"
    assert like_pattern("x\\") == "%x\\%"


def test_search_case_and_wildcards(spark):
    cat = catalog(
        spark,
        subject=[(1, "Rust", "r", "", False), (2, "abc", "a", "", False)],
        tag=[(1, "Rust", False), (2, "abc", False), (3, "ab%", False)],
    )
    assert [r.id for r in listings.subject_search(cat, "rust").collect()] == []
    assert [r.id for r in listings.tag_search(cat, "rust").collect()] == [1]
    assert sorted(r.id for r in listings.subject_search(cat, "a_c").collect()) == [2]
    assert [r.id for r in listings.subject_search(cat, "a\\_c").collect()] == []
    assert [r.id for r in listings.subject_search(cat, "\\a").collect()] == [2]
    assert [r.id for r in listings.tag_search(cat, "b\\%").collect()] == [3]


def test_articles_without_content_are_not_published(spark):
    md = "中" * 201
    cat = catalog(
        spark,
        subject=SUBJECTS,
        topic=[topic_row(1), topic_row(2), topic_row(3, subject_id=2)],
        topic_content=[(1, md, "<p>x</p>"), (3, "m", "h")],
    )
    assert sorted(r.id for r in views.topic_list_with_tags(cat).collect()) == [1, 2, 3]
    assert [r.id for r in views.published_topics(cat).collect()] == [1]
    assert sorted(r.id for r in views.topic_edit_view(cat).collect()) == [1, 3]
    excerpt = views.published_excerpts(cat).collect()[0].summary
    assert excerpt == "中" * 200


def test_paging_totals_and_bounds(spark):
    for n, pages in ((0, 0), (30, 1), (31, 2)):
        df = spark.range(1, n + 1).withColumnRenamed("id", "id")
        page = paginate(df, [F.col("id").desc()], 0)
        assert page.totals.collect()[0].total_pages == pages
        assert page.totals.collect()[0].total_records == n
    df = spark.range(1, 32)
    last = paginate(df, [F.col("id").desc()], 1).rows.collect()
    assert [(r.id, r.pos, r.total_pages) for r in last] == [(1, 1, 2)]
    assert paginate(df, [F.col("id").desc()], 5).rows.count() == 0


def test_pages_partition_the_result(spark):
    df = spark.range(1, 100)
    seen = []
    for p in range(4):
        seen += [r.id for r in paginate(df, [F.col("id").asc()], p).rows.collect()]
    assert sorted(seen) == list(range(1, 100))


def test_page_manifest_of_a_hot_tag_matches_plain_numbering(spark):
    ids = list(range(1, 200))
    cat = catalog(
        spark,
        subject=SUBJECTS,
        topic=[topic_row(i) for i in ids],
        topic_content=[(i, "m", "h") for i in ids],
        tag=[(1, "hot", False)],
        topic_tag=[(i, 1, False) for i in ids],
    )
    from contentlake.operators.paging import page_positions

    members = spark.createDataFrame([("tag", "hot", i) for i in ids], "kind string, group_name string, id long")
    placed = page_positions(members, ["kind", "group_name"], "id", bucket_width=16).collect()
    assert sorted((r.id, r.page, r.pos) for r in placed) == [(i, (i - 1) // 30, (i - 1) % 30 + 1) for i in ids]
    manifest = listings.page_manifest(cat).where("kind = 'tag'").collect()
    assert len(manifest) == len(ids) and {r.total_pages for r in manifest} == {7}


def _log(spark, rows):
    """A back-office log from ``(seq, entity, op, {fields})`` tuples."""

    def row(seq, entity, op, target_id=None, name=None, slug=None, summary=None, username=None, password=None):
        return (seq, entity, op, target_id, name, slug, summary, username, password, None, at(seq))

    return table(spark, "catalog_changes", [row(*r[:3], **r[3]) if len(r) > 3 else row(*r) for r in rows])


def test_create_rules_deleted_keys_and_invalid_first(spark):
    cat = catalog(spark, subject=SUBJECTS)
    log = _log(
        spark,
        [
            (1, "subject", "create", {"name": "x", "slug": "gone", "summary": ""}),
            (2, "subject", "create", {"name": "n" * 101, "slug": "new", "summary": ""}),
            (3, "subject", "create", {"name": "ok", "slug": "new", "summary": ""}),
            (4, "subject", "create", {"name": "again", "slug": "new", "summary": ""}),
            (5, "subject", "create", {"name": "pad" + " " * 200, "slug": "pad", "summary": ""}),
            (5, "subject", "create", {"name": "pad" + " " * 200, "slug": "pad", "summary": ""}),  # a resent copy
        ],
    )
    result = changes.subject_create(cat.subject, log)
    outcome = {r.seq: (r.status, r.id) for r in result.outcomes.collect()}
    assert outcome == {1: ("exists", None), 2: ("invalid", None), 3: ("ok", 3), 4: ("exists", None), 5: ("ok", 4)}
    assert result.tables["subject"].count() == 4


def test_updates_swapping_slugs_both_exist(spark):
    cat = catalog(spark, subject=[(1, "A", "a", "", False), (2, "B", "b", "", False)])
    log = _log(
        spark,
        [
            (1, "subject", "update", {"target_id": 1, "name": "A", "slug": "b", "summary": ""}),
            (2, "subject", "update", {"target_id": 2, "name": "B", "slug": "a", "summary": ""}),
            (3, "subject", "update", {"target_id": 9, "name": "C", "slug": "c", "summary": ""}),
        ],
    )
    outcome = {r.seq: r.status for r in changes.subject_update(cat.subject, log).outcomes.collect()}
    assert outcome == {1: "exists", 2: "exists", 3: "not_found"}


def test_system_accounts_are_skipped(spark):
    # Accounts and their "h" password hashes are made up for the test.
    cat = catalog(spark, admin_account=[(1, "root", "h", True, False), (2, "ed", "h", False, False)])
    log = _log(spark, [(1, "admin", "delete", {"target_id": 1}), (2, "admin", "delete", {"target_id": 2}), (3, "admin", "restore", {"target_id": 2})])
    result = changes.admin_soft_delete(cat.admin_account, log)
    assert {r.seq: (r.status, r.is_del) for r in result.outcomes.collect()} == {
        1: ("skipped", False), 2: ("superseded", False), 3: ("ok", False),
    }


def test_topic_delete_and_restore_flag_all_links(spark):
    cat = catalog(spark, topic=[topic_row(1)], topic_tag=[(1, 1, False), (1, 2, True)])
    for op, flag in (("delete", True), ("restore", False)):
        result = changes.topic_soft_delete(cat.topic, cat.topic_tag, _log(spark, [(1, "topic", op, {"target_id": 1})]))
        assert [(r.topic_rows, r.link_rows) for r in result.outcomes.collect()] == [(1, 2)]
        assert {r.is_del for r in result.tables["topic_tag"].collect()} == {flag}


def _topic_log(spark, rows):
    out = []
    for seq, op, id_, subject_id, slug, tags in rows:
        out.append((seq, op, id_, subject_id, f"t{seq}", slug, "s", "src", "a", f"# h{seq}", tags, at(seq)))
    return table(spark, "topic_changes", out)


def test_ids_do_not_depend_on_partitioning(spark):
    cat = catalog(spark, tag=[(10, "x", False)])
    rows = [(i, "tag", "create", {"name": f"n{i % 50}"}) for i in range(1, 400)]
    log = _log(spark, rows)
    one = sorted(changes.tag_create(cat.tag, log.repartition(1)).outcomes.collect())
    many = sorted(changes.tag_create(cat.tag, log.repartition(16)).outcomes.collect())
    assert one == many
    assert [r.id for r in one if r.status == "ok"] == list(range(11, 61))


def test_cookie_and_clock_helpers(spark):
    df = spark.createDataFrame(
        [("s=a=b; s = c ; s=d",), ("\ts　= v ;",), (None,), ("S=x",), ("s=",)], "h string"
    )
    assert [r.v for r in df.select(cookie_value(F.col("h"), "s").alias("v")).collect()] == ["c", "v", None, None, ""]
    row = spark.range(1).select(dateline_text(F.lit(1640995200)).alias("t")).collect()[0]
    assert row.t == "2022/01/01 08:00:00"


def test_length_rule_allows_trailing_space_excess(spark):
    df = spark.createDataFrame([("a" * 100,), ("a" * 100 + "   ",), ("a" * 101,), (" " * 101,)], "v string")
    assert [r.ok for r in df.select(within_limit(F.col("v"), 100).alias("ok")).collect()] == [True, True, False, True]
