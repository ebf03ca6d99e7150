"""Properties: bulk creates give the tables of one-by-one application, whatever the partitioning.

Statuses of rejected requests may differ: in a batch, a request is checked against the keys
held before the batch, then for validity, and only then against earlier requests of the batch,
so a later invalid request for a key claimed earlier in the batch is ``invalid`` rather than
``exists``. Which requests succeed, and with which ids, is the same.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contentlake.operators import changes
from tests.builders import at, table

SLUGS = ["a", "b", "c", "taken", "gone"]


def _one_by_one(existing: dict[str, int], requests: list[tuple[int, str | None, str]]) -> dict[int, tuple[str, int | None]]:
    """Apply subject creates in seq order, one at a time."""
    held = dict(existing)
    next_id = max(held.values(), default=0)
    out = {}
    for seq, slug, name in sorted(requests):
        if slug is not None and slug in held:
            out[seq] = ("exists", None)
        elif slug is None or len(name.rstrip(" ")) > 100:
            out[seq] = ("invalid", None)
        else:
            next_id += 1
            held[slug] = next_id
            out[seq] = ("ok", next_id)
    return out


request = st.tuples(st.sampled_from(SLUGS + [None]), st.sampled_from(["n", "x" * 101, "y" * 100 + "  "]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=12), st.integers(min_value=1, max_value=6))
def test_bulk_create_equals_one_by_one(spark, reqs, partitions):
    subjects = table(spark, "subject", [(4, "T", "taken", "", False), (9, "G", "gone", "", True)])
    rows = [(seq + 1, slug, name) for seq, (slug, name) in enumerate(reqs)]
    log = table(
        spark,
        "catalog_changes",
        [(seq, "subject", "create", None, name, slug, "", None, None, None, at(seq)) for seq, slug, name in rows],
    ).repartition(partitions)
    result = changes.subject_create(subjects, log)
    got = {r.seq: (r.status, r.id) for r in result.outcomes.collect()}
    expected = _one_by_one({"taken": 4, "gone": 9}, rows)
    assert {s: v for s, v in got.items() if v[0] == "ok"} == {s: v for s, v in expected.items() if v[0] == "ok"}
    assert set(got) == set(expected)
    table_rows = {(r.id, r.slug) for r in result.tables["subject"].collect()}
    created = {(v[1], slug) for seq, slug, _ in rows for s, v in expected.items() if s == seq and v[0] == "ok"}
    assert table_rows == {(4, "taken"), (9, "gone")} | created
