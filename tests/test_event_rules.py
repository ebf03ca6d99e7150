"""Event jobs: TTL boundaries, exact ranks under a hot article, approximations, laws."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from contentlake.operators import approx, catalog_log, constraints, events, redemption, related, sessions, site_reports
from contentlake.sources.snapshot import snapshot_roundtrip
from contentlake.sources.tables import Catalog, read_table
from tests.builders import at, catalog, table, topic_row
from tests.conftest import data_dir


def test_redemption_once_in_time_and_verified(spark):
    # Block tokens are made up for the test.
    blocks = table(spark, "hidden_blocks", [("t1", 1, 0, "p", "one", at(0)), ("t2", 1, 1, "p", "two", at(0))])
    requests = table(
        spark,
        "redeem_requests",
        [
            (1, at(5), "t1,t1,unknown", True),
            (2, at(6), "t1", True),
            (3, at(1199), "t2", False),
            (4, at(1200), "t2", True),
            (4, at(1200), "t2", True),  # a resent copy
        ],
    )
    got = sorted((r.seq, r.token) for r in redemption.redeem_blocks(requests, blocks).collect())
    assert got == [(1, "t1")]
    errors = {r.seq: r.reason for r in redemption.redeem_errors(requests, redemption.redeem_blocks(requests, blocks)).collect()}
    assert errors == {2: "nothing_available", 3: "unverified", 4: "nothing_available"}


def test_redemption_boundary_just_inside(spark):
    blocks = table(spark, "hidden_blocks", [("t1", 1, 0, "p", "one", at(0))])
    requests = table(spark, "redeem_requests", [(1, at(1199), "t1", True)])
    assert [r.seq for r in redemption.redeem_blocks(requests, blocks).collect()] == [1]


def test_sessions_do_not_slide(spark):
    # Session tokens and cookies below are made up for the test.
    rows = [
        (1, at(0), "POST", "/login", None, "ed", "tok"),
        (2, at(1000), "GET", "/admin", "site_session=tok", None, None),
        (3, at(1300), "GET", "/admin", "site_session=tok", None, None),
        (4, at(10), "GET", "/admin", None, None, None),
        (5, at(20), "GET", "/admin/x", "site_session=nope", None, None),
        (6, at(2000), "POST", "/login", None, "ed", "tok2"),
        (7, at(2100), "GET", "/logout", "site_session=tok2", None, None),
        (8, at(2100), "GET", "/admin", "site_session=tok2", None, None),
    ]
    log = table(spark, "admin_requests", rows)
    status = {r.seq: r.status for r in sessions.session_audit(log).collect()}
    assert status == {2: "valid", 3: "expired", 4: "no_cookie", 5: "unknown", 8: "logged_out"}
    summary = {r.token: (r.valid_requests, r.ended) for r in sessions.session_summary(log).collect()}
    assert summary == {"tok": (1, "expiry"), "tok2": (0, "logout")}


def _hot_catalog(spark, views_per_article):
    ids = list(views_per_article)
    cat = catalog(
        spark,
        subject=[(1, "S", "s", "", False)],
        topic=[topic_row(i, hit=i) for i in ids],
        topic_content=[(i, "m", "h") for i in ids],
    )
    rows = []
    eid = 0
    for i, n in views_per_article.items():
        for k in range(n):
            eid += 1
            rows.append((eid, at((eid * 7919) % 5000), "s", f"t-{i}"))
    return cat, table(spark, "view_events", rows)


def test_hit_display_is_exact_under_a_hot_article(spark):
    cat, views = _hot_catalog(spark, {1: 3000, 2: 40, 3: 1})
    got = events.hit_display(cat, views, bucket_seconds=7)
    w = Window.partitionBy("id").orderBy("ts", "event_id")
    plain = events.counted_views(cat, views).select(
        "event_id", "id", (F.col("hit") + F.row_number().over(w)).alias("shown_hit")
    )
    assert sorted(got.collect()) == sorted(plain.collect())


def test_heavy_hitters_meet_their_bounds(spark):
    cat, views = _hot_catalog(spark, {1: 2000, 2: 300, 3: 60, 4: 9, **{i: 1 for i in range(5, 300)}})
    exact = {r.id: r.views for r in events.views_per_article(cat, views).collect()}
    n = sum(exact.values())
    got = {r.id: r.views_est for r in approx.hot_topics_approx(cat, views.repartition(7), counters=50).collect()}
    for i, c in exact.items():
        if c > 0.01 * n:
            assert i in got
        if c <= 0.005 * n:
            assert i not in got
    for i, est in got.items():
        assert abs(est - exact[i]) <= n / 51


def test_view_quantiles_within_rank_error(spark):
    cat, views = _hot_catalog(spark, {i: i % 17 for i in range(1, 120)})
    per = sorted(events.views_per_article(cat, views).collect(), key=lambda r: r.views)
    counts = sorted([r.views for r in per] + [0] * (119 - len(per)))
    row = approx.view_quantiles_approx(cat, views).collect()[0]
    assert row.articles == 119
    for q, value in ((0.5, row.p50), (0.9, row.p90)):
        ranks = [k for k, v in enumerate(counts) if v == value]
        assert any(abs(k - q * 119) <= max(1, 0.01 * 119) + 1 for k in ranks)


def test_related_topics_equal_all_pairs(spark):
    cat = Catalog.load(spark, data_dir("sf0.01"))
    assert sorted(related.related_topics(cat).collect()) == sorted(related.related_topics_by_pairs(cat).collect())


def test_articles_with_many_tags_meet_under_few_sets(spark):
    # Tag 0 is on every article; a third share 20 more, and some of those have a tag of their own.
    tags = {i: {0} | (set(range(1, 21)) if i % 3 == 0 else {21 + i % 7}) | ({40 + i} if i % 6 == 0 else set()) for i in range(300)}
    cat = catalog(
        spark, subject=[(1, "s", "s", "", False)], topic=[topic_row(i) for i in tags], topic_content=[(i, "", "") for i in tags],
        tag=[(t, f"t{t}", False) for t in range(400)], topic_tag=[(i, t, False) for i, own in tags.items() for t in own],
    )
    assert sorted(related.related_topics(cat).collect()) == sorted(related.related_topics_by_pairs(cat).collect())
    shared = related.shared_sets(related._tag_sets(cat), top=5)
    assert shared.count() < 4 * len(tags) and shared.select("key").distinct().count() < 2 + 7 + 50 + 1


def test_snapshot_round_trip(spark):
    cat = Catalog.load(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="snap-") + "/catalog"
    rows = snapshot_roundtrip(spark, cat, out).collect()
    assert len(rows) == 6 and all(r.equal and r.source_rows == r.restored_rows for r in rows)


def test_applied_log_keeps_the_catalog_consistent(spark):
    folder = data_dir("sf0.01")
    cat = Catalog.load(spark, folder)
    assert constraints.constraint_report(cat).count() == 0
    change = catalog_log.apply_catalog_changes(cat, read_table(spark, folder, "catalog_changes"))
    after = cat.with_tables(**{k: v for k, v in change.tables.items()})
    assert constraints.constraint_report(after).count() == 0


def test_constraint_report_finds_planted_violations(spark):
    cat = catalog(
        spark,
        subject=[(1, "a", "same", "", False), (2, "b", "same", "", False), (3, None, "c", "", False)],
        topic=[topic_row(1, subject_id=9), topic_row(1, subject_id=1)],
        tag=[(1, "x" * 101, False)],
        topic_tag=[(5, 1, False)],
    )
    found = {(r.table_name, r.rule, r.column_name) for r in constraints.constraint_report(cat).collect()}
    assert {
        ("subject", "unique", "slug"), ("subject", "not_null", "name"), ("topic", "pk", "id"),
        ("topic", "fk", "subject_id"), ("tag", "length", "name"), ("topic_tag", "fk", "topic_id"),
    } <= found


def _split_into_files(spark, df, order, parts, folder):
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    step = (hi - lo) // parts + 1
    os.makedirs(folder)
    for i in range(parts):
        part = f"{folder}-part{i}"
        df.where((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step)).coalesce(1).write.parquet(part)
        for f in glob.glob(f"{part}/*.parquet"):
            target = f"{folder}/{i:03d}.parquet"
            shutil.copy(f, target)
            os.utime(target, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    return folder


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_streams_equal_their_batch_twins(spark):
    from contentlake.streaming import redeem, sessions as session_stream, views as view_stream

    folder = data_dir("sf0.01")
    cat = Catalog.load(spark, folder)
    tmp = tempfile.mkdtemp(prefix="streams-")
    ve = read_table(spark, folder, "view_events")
    src = _split_into_files(spark, ve, "event_id", 4, f"{tmp}/views")
    hits = view_stream.hit_stream(spark, cat, src, f"{tmp}/hits", files_per_batch=1)
    assert _rows(hits) == _rows(events.hit_counts(cat, ve))
    again = view_stream.hit_stream(spark, cat, src, f"{tmp}/hits", files_per_batch=1)
    assert _rows(again) == _rows(hits)
    daily = view_stream.daily_views_stream(spark, cat, src, f"{tmp}/daily", files_per_batch=2)
    dropped = view_stream.dropped_views(spark, f"{tmp}/daily").select("event_id")
    assert _rows(daily) == _rows(events.daily_views(cat, ve.join(dropped, "event_id", "left_anti")))

    rr, hb = read_table(spark, folder, "redeem_requests"), read_table(spark, folder, "hidden_blocks")
    rsrc = _split_into_files(spark, rr, "seq", 3, f"{tmp}/redeem_src")
    got = redeem.redeem_stream(spark, hb, rsrc, f"{tmp}/redeem", files_per_batch=1)
    late = redeem.dropped_requests(spark, f"{tmp}/redeem").select("seq")
    assert _rows(got) == _rows(redemption.redeem_blocks(rr.join(late, "seq", "left_anti"), hb))

    ar = read_table(spark, folder, "admin_requests")
    asrc = _split_into_files(spark, ar, "seq", 3, f"{tmp}/admin_src")
    audited = session_stream.session_stream(spark, asrc, f"{tmp}/sessions", files_per_batch=1)
    late = session_stream.dropped_rows(spark, f"{tmp}/sessions").select("seq")
    assert _rows(audited) == _rows(sessions.session_audit(ar.join(late, "seq", "left_anti")))


def test_broken_links_give_the_first_reason(spark):
    cat = catalog(
        spark,
        subject=[(1, "S", "s", "", False), (2, "D", "d", "", True)],
        topic=[topic_row(1), topic_row(2, is_del=True), topic_row(3), topic_row(4, subject_id=2)],
        topic_content=[(1, "m", "h"), (2, "m", "h"), (4, "m", "h")],
    )
    views = table(
        spark,
        "view_events",
        [
            (1, at(0), "s", "t-1"), (2, at(1), "s", "t-2"), (3, at(2), "s", "t-3"), (4, at(3), "d", "t-4"),
            (5, at(4), "x", "t-1"), (6, at(5), "s", "nope"), (7, at(6), None, "t-1"), (8, at(7), "s", "nope"),
            (8, at(7), "s", "nope"),  # a resent copy
        ],
    )
    got = {(r.subject_slug, r.slug): (r.reason, r.views) for r in site_reports.broken_links(cat, views).collect()}
    assert got == {
        ("s", "t-2"): ("deleted_article", 1), ("s", "t-3"): ("no_content", 1), ("d", "t-4"): ("deleted_series", 1),
        ("x", "t-1"): ("unknown_series", 1), ("s", "nope"): ("unknown_article", 2), (None, "t-1"): ("missing_part", 1),
    }


def test_daily_stream_drops_exactly_the_too_late_views(spark):
    from contentlake.streaming import views as view_stream

    # A made-up view log: steady views, a few arriving 7 hours late, and a resent copy.
    cat, _ = _hot_catalog(spark, {1: 1, 2: 1})
    rows = []
    for eid in range(1, 301):
        ts = at(eid * 600)
        if eid % 37 == 0:
            ts = at(eid * 600 - 7 * 3600)
        rows.append((eid, ts, "s", f"t-{1 + eid % 2}"))
    rows.append(rows[100])
    views = table(spark, "view_events", rows)
    prior, late = None, set()
    for eid, ts, _, _ in sorted(set(rows)):
        if prior is not None and (prior - ts).total_seconds() > 6 * 3600:
            late.add(eid)
        prior = ts if prior is None else max(prior, ts)
    tmp = tempfile.mkdtemp(prefix="late-")
    src = _split_into_files(spark, views, "event_id", 3, f"{tmp}/views")
    got = view_stream.daily_views_stream(spark, cat, src, f"{tmp}/state", files_per_batch=1)
    dropped = {r.event_id for r in view_stream.dropped_views(spark, f"{tmp}/state").collect()}
    assert dropped == late and len(late) > 0
    kept = views.where(~F.col("event_id").isin(sorted(late)))
    assert _rows(got) == _rows(events.daily_views(cat, kept))


def test_redeem_stream_drops_requests_beyond_a_lifetime(spark):
    from contentlake.streaming import redeem

    # Made-up block tokens and requests: some requests are 25 minutes behind the log's progress.
    blocks = table(spark, "hidden_blocks", [(f"k{i}", i, 0, "p", f"c{i}", at(i * 300)) for i in range(40)])
    rows = []
    for seq in range(1, 121):
        ts = at(seq * 100 - (1500 if seq % 11 == 0 else 0))
        rows.append((seq, ts, f"k{(seq // 3) % 40},k{(seq // 2) % 40}", seq % 7 != 0))
    requests = table(spark, "redeem_requests", rows)
    prior, late = None, set()
    for seq, ts, _, _ in rows:
        if prior is not None and (prior - ts).total_seconds() > 1200:
            late.add(seq)
        prior = ts if prior is None else max(prior, ts)
    tmp = tempfile.mkdtemp(prefix="redeem-late-")
    src = _split_into_files(spark, requests, "seq", 4, f"{tmp}/requests")
    got = redeem.redeem_stream(spark, blocks, src, f"{tmp}/state", files_per_batch=1)
    dropped = {r.seq for r in redeem.dropped_requests(spark, f"{tmp}/state").collect()}
    assert dropped == late and len(late) > 0
    kept = requests.where(~F.col("seq").isin(sorted(late)))
    assert _rows(got) == _rows(redemption.redeem_blocks(kept, blocks))


def test_stream_states_forget_what_expired(spark):
    from contentlake.streaming import redeem, sessions as session_stream
    from contentlake.streaming.state import last_state

    # Made-up tokens: a block is issued, and a session opened, every 10 minutes for a day.
    blocks = table(spark, "hidden_blocks", [(f"k{i}", i, 0, "p", "c", at(i * 600)) for i in range(144)])
    asks = table(spark, "redeem_requests", [(i, at(i * 600 + 30), f"k{i}", True) for i in range(144)])
    log = [(2 * i, at(i * 600), "POST", "/login", None, "ed", f"t{i}") for i in range(144)]
    log += [(2 * i + 1, at(i * 600 + 60), "GET", "/admin/tag", f"site_session=t{i // 2}", None, None) for i in range(144)]
    requests = table(spark, "admin_requests", log)
    tmp = tempfile.mkdtemp(prefix="forget-")
    listed = []
    for name, rows, run in (
        ("redeem", asks, lambda source, state: redeem.redeem_stream(spark, blocks, source, state, files_per_batch=1)),
        ("sessions", requests, lambda source, state: session_stream.session_stream(spark, source, state, files_per_batch=1)),
    ):
        source = _split_into_files(spark, rows, "seq", 12, f"{tmp}/{name}-source")
        result = _rows(run(source, f"{tmp}/{name}"))
        assert result == _rows(run(source, f"{tmp}/{name}"))  # a restart
        assert result == _rows(redemption.redeem_blocks(asks, blocks) if name == "redeem" else sessions.session_audit(requests))
        end = last_state(spark, f"{tmp}/{name}")
        listed.append({table_name: end.read(table_name, "token string").count() for table_name in (["open"] if name == "redeem" else ["waiting", "logouts"])})
    assert 0 < listed[0]["open"] <= 5
    assert 0 < listed[1]["waiting"] <= 5 and listed[1]["logouts"] == 0
