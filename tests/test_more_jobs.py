"""Jobs checked by construction: rendering, body upserts, renames, accounts, JSON, replay."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from contentlake.operators import changes, fields
from contentlake.sources.tables import Catalog
from tests.builders import at, table
from tests.conftest import data_dir
from tests.test_rules import _log


def _topic_changes(spark, rows):
    return table(
        spark,
        "topic_changes",
        [(seq, op, id_, "1", "t", f"s{seq}", "s", "src", "a", md, tags, at(seq)) for seq, op, id_, md, tags in rows],
    )


def test_tag_rename_refuses_held_names(spark):
    tags = table(spark, "tag", [(1, "a", False), (2, "b", True), (3, "c", False)])
    log = _log(
        spark,
        [
            (1, "tag", "update", {"target_id": 1, "name": "b"}),
            (2, "tag", "update", {"target_id": 3, "name": "z"}),
            (3, "tag", "update", {"target_id": 3, "name": "y"}),
            (4, "tag", "update", {"target_id": 2, "name": "y"}),
            (5, "tag", "update", {"target_id": 1, "name": None}),
        ],
    )
    result = changes.tag_rename(tags, log)
    assert {r.seq: r.status for r in result.outcomes.collect()} == {1: "exists", 2: "superseded", 3: "ok", 4: "exists", 5: "invalid"}
    assert {r.id: (r.name, r.is_del) for r in result.tables["tag"].collect()} == {1: ("a", False), 2: ("b", True), 3: ("y", False)}


def test_accounts_create_and_update_never_output_passwords(spark):
    # Account names and password hashes are made up for the test.
    admins = table(spark, "admin_account", [(1, "root", "h0", True, True), (2, "ed", "h1", False, False)])
    log = _log(
        spark,
        [
            (1, "admin", "create", {"username": "ed", "password": "h2"}),
            (2, "admin", "create", {"username": "new", "password": "h3"}),
            (3, "admin", "update", {"target_id": 1, "password": "h4"}),
            (4, "admin", "update", {"target_id": 7, "password": "h5"}),
        ],
    )
    created = changes.admin_create(admins, log)
    assert "password" not in created.outcomes.columns
    assert {r.seq: (r.status, r.id) for r in created.outcomes.collect()} == {1: ("exists", None), 2: ("ok", 3)}
    assert created.tables["admin_account"].where("id = 3").collect()[0][1:] == ("new", "h3", False, False)
    updated = changes.admin_update(admins, log)
    assert {r.seq: r.status for r in updated.outcomes.collect()} == {3: "ok", 4: "not_found"}
    assert updated.tables["admin_account"].where("id = 1").collect()[0][1:] == ("root", "h4", True, True)


def test_json_round_trip_is_lossless(spark):
    cat = Catalog.load(spark, data_dir("odd"))
    rows = fields.json_roundtrip(cat)
    assert rows.where(~F.col("same")).count() == 0
    assert rows.where(F.col("doc").contains('"tag_names":null')).count() > 0
