"""Change jobs against their reference SQL on a generated back-office log.

The log is made up for the test (seeded): a few hundred requests over every entity and op,
with taken, padded, case-changed, over-long and unknown values, repeated targets and resent
copies, next to the sf0.01 catalog.
"""

from __future__ import annotations

import random
import tempfile

import pytest

from contentlake.operators import changes_sql
from contentlake.plans import changes
from contentlake.sources.tables import read_table, table_path
from tests.builders import at, table
from tests.conftest import TABLES, data_dir, duck_over, rows_of

CASES = {
    "subject_create": (changes.subject_create, changes_sql.SUBJECT_CREATE_SQL),
    "subject_update": (changes.subject_update, changes_sql.SUBJECT_UPDATE_SQL),
    "tag_create": (changes.tag_create, changes_sql.TAG_CREATE_SQL),
    "tag_rename": (changes.tag_rename, changes_sql.TAG_RENAME_SQL),
    "admin_create": (changes.admin_create, changes_sql.ADMIN_CREATE_SQL),
    "admin_update": (changes.admin_update, changes_sql.ADMIN_UPDATE_SQL),
    "soft_delete": (changes.soft_delete, changes_sql.SOFT_DELETE_SQL),
    "admin_soft_delete": (changes.admin_soft_delete, changes_sql.ADMIN_SOFT_DELETE_SQL),
    "topic_soft_delete": (changes.topic_soft_delete, changes_sql.TOPIC_SOFT_DELETE_SQL),
    "assign_ids": (changes.assign_ids, changes_sql.ASSIGN_IDS_SQL),
    "quarantine_changes": (changes.quarantine_changes, changes_sql.QUARANTINE_CHANGES_SQL),
    "change_ingest": (changes.change_ingest, changes_sql.CHANGE_INGEST_SQL),
    "publish_topics": (changes.publish_topics, changes_sql.PUBLISH_TOPICS_SQL),
    "revise_topics": (changes.revise_topics, changes_sql.REVISE_TOPICS_SQL),
    "tag_upsert": (changes.tag_upsert, changes_sql.TAG_UPSERT_SQL),
    "topic_tag_link": (changes.topic_tag_link, changes_sql.TOPIC_TAG_LINK_SQL),
    "topic_tag_replace": (changes.topic_tag_replace, changes_sql.TOPIC_TAG_REPLACE_SQL),
}


@pytest.fixture(scope="module")
def folder(spark):
    source = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="generated-") + "/tables"
    for name in TABLES:
        if name not in ("catalog_changes", "topic_changes"):
            read_table(spark, source, name).write.parquet(table_path(out, name))
    subjects = [r.slug for r in read_table(spark, source, "subject").collect()]
    tags = [r.name for r in read_table(spark, source, "tag").collect()]
    users = [r.username for r in read_table(spark, source, "admin_account").collect()]
    rng = random.Random(7)
    values = {
        "subject": subjects[:5] + ["fresh-a", "fresh-b", "Fresh-a", "fresh-a  ", "s" * 101],
        "tag": tags[:5] + ["new-a", "new-b", "New-a", " new-a", "t" * 101],
        "admin": users[:3] + ["new.user", "new.user ", "u" * 51],
    }
    ids = {"subject": 70, "tag": 170, "admin": 20, "topic": 320}
    rows = []
    for seq in range(1, 401):
        entity = rng.choice(["subject", "tag", "admin", "topic"])
        op = rng.choice(["delete", "restore"] if entity == "topic" else ["create", "update", "delete", "restore"])
        target = None if op == "create" else rng.choice([None, rng.randint(1, ids[entity]), rng.randint(1, 8)])
        value = rng.choice(values.get(entity, [None]))
        name = value if entity in ("subject", "tag") and rng.random() > 0.05 else None
        slug = value if entity == "subject" else None
        summary = rng.choice(["", "x", "y" * 256]) if entity == "subject" else None
        username = value if entity == "admin" else None
        password = rng.choice(["hash-a", None, "p" * 256]) if entity == "admin" else None
        row = (seq, entity, op, target, name, slug, summary, username, password, op == "delete", at(seq))
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    table(spark, "catalog_changes", rows).write.parquet(table_path(out, "catalog_changes"))

    topics = read_table(spark, source, "topic").select("id", "subject_id", "slug").collect()
    slugs = [r.slug for r in topics[:6]] + ["gen-a", "gen-b", "Gen-a", "gen-a ", "g" * 101]
    sids = [str(r.subject_id) for r in topics[:4]] + ["1", " 1", "1x", "", "-1", "3.0", "0001", "99999999999", None]
    pieces = tags[:4] + ["", " spaced", "fresh-tag", "n" * 101, "Fresh-tag"]
    article_rows = []
    for seq in range(1, 301):
        op = rng.choice(["create", "update", "update", "delete"])
        target = None if op == "create" else rng.choice([None, topics[rng.randrange(len(topics))].id, 99999])
        tag_list = rng.choice(["", None, ",".join(rng.sample(pieces, rng.randint(1, 4))), "a, b,,a,"])
        summary = rng.choice(["s", "", "z" * 256, "w" * 255 + "   "])
        md = rng.choice(["# t", None, "body"])
        row = (seq, op, target, rng.choice(sids), "title", rng.choice(slugs), summary, "src", "author", md, tag_list, at(seq))
        article_rows.append(row)
        if rng.random() < 0.05:
            article_rows.append(row)
    table(spark, "topic_changes", article_rows).write.parquet(table_path(out, "topic_changes"))
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_generated_log_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = duck_over(folder).execute(sql)
    assert [d[0] for d in expected.description] == got.columns
    assert rows_of(got.collect()) == rows_of(expected.fetchall())


def test_whole_log_agrees_with_each_batch(spark, folder):
    """Applying the whole log decides each request as its own batch job does, except where the
    log-level rules differ: a request missing a field its op needs is ``invalid``, and an update
    claiming a value that a create of the same log took is ``exists``."""
    from pyspark.sql import functions as F

    from contentlake.operators import catalog_log, changes as ops
    from contentlake.sources.ingest import catalog_reason
    from contentlake.sources.tables import Catalog

    cat = Catalog.load(spark, folder)
    log = read_table(spark, folder, "catalog_changes")
    whole = {r.seq: (r.status, r.id) for r in catalog_log.apply_catalog_changes(cat, log).outcomes.collect()}
    missing = {r.seq for r in log.where(catalog_reason().isNotNull()).select("seq").collect()}
    clean = log.where(catalog_reason().isNull())
    parts = {}
    for result in (
        ops.subject_create(cat.subject, clean), ops.subject_update(cat.subject, clean), ops.tag_create(cat.tag, clean),
        ops.tag_rename(cat.tag, clean), ops.admin_create(cat.admin_account, clean), ops.admin_update(cat.admin_account, clean),
    ):
        parts.update({r.seq: (r.status, r.id) for r in result.outcomes.collect()})
    for result in (ops.soft_delete(cat.subject, cat.tag, clean), ops.admin_soft_delete(cat.admin_account, clean),
                   ops.topic_soft_delete(cat.topic, cat.topic_tag, clean)):
        parts.update({r.seq: (r.status, r.id) for r in result.outcomes.collect()})
    created = ops.subject_create(cat.subject, clean).outcomes.where(F.col("status") == "ok").select("seq")
    created_slugs = {r.slug for r in clean.join(created, "seq").collect()}
    created_tags = {r.name for r in clean.join(ops.tag_create(cat.tag, clean).outcomes.where(F.col("status") == "ok").select("seq"), "seq").collect()}
    requests = {r.seq: r for r in log.dropDuplicates(["seq"]).collect()}
    assert set(whole) == set(requests)
    for seq, (status, id_) in whole.items():
        r = requests[seq]
        if seq in missing:
            assert status == "invalid"
            continue
        expected_status, expected_id = parts[seq]
        took = r.op == "update" and ((r.entity == "subject" and r.slug in created_slugs) or (r.entity == "tag" and r.name in created_tags))
        if took and expected_status == "ok":
            assert status == "exists"
        else:
            assert (status, id_) == (expected_status, None if expected_id is None else int(expected_id)), seq


def test_whole_log_leaves_a_consistent_catalog(spark, folder):
    from contentlake.operators import catalog_log, constraints
    from contentlake.sources.tables import Catalog

    cat = Catalog.load(spark, folder)
    change = catalog_log.apply_catalog_changes(cat, read_table(spark, folder, "catalog_changes"))
    after = cat.with_tables(**change.tables)
    assert constraints.constraint_report(after).count() == 0
