"""The search log answered at once against matching every pattern with every name."""

from __future__ import annotations

import re

import pytest

from contentlake.operators import searches

from .builders import catalog, table, topic_row

NAMES = ["Straße", "ΣΟΦΟΣ", "σοφός", "50% off", "a_b", "c\\d", "", "数据库 Rust", "Istanbul ıI", "😀 ok", "\tx", "rust", "RUST in rust", "line\nbreak"]
KEYWORDS = ["", None, "ς", "Σ", "s", "RUST", "rust", "\\%", "%", "_", "_____________", "a\\_b", "\\\\", "\\", "x\\", "数据", "😀", "t r", "b%k", "%%_", "i", "ß", "e\\x"]


SERIES = [(i, name, i % 5 == 4) for i, name in enumerate(NAMES)]
ENTRIES = {
    "subject": SERIES,
    "tag": [(i, name if i < len(NAMES) else f"{name}{i}", i % 4 == 3) for i, name in enumerate(NAMES * 5)],
    "admin": [(i, name, i % 3 == 2) for i, name in enumerate(NAMES)],
    "topic": [],
}
#: Articles of live series: id, title, whether deleted, and the series' name.
TOPICS = [(i + 100, name or "-", i % 7 == 6, NAMES[i % 14]) for i, name in enumerate(NAMES * 6) if i % 14 % 5 != 4]


def matches(keyword: str, name: str, ignore_case: bool = False) -> bool:
    """Whether the name holds the keyword, read as a pattern from left to right."""
    pattern, pieces = iter(f"%{keyword}%"), []
    for letter in pattern:
        if letter == "\\":
            letter = next(pattern)
            pieces.append(re.escape(letter))
        else:
            pieces.append({"%": ".*", "_": "."}.get(letter, re.escape(letter)))
    return re.fullmatch("".join(pieces), name, re.DOTALL | (re.IGNORECASE if ignore_case else 0)) is not None


@pytest.fixture(scope="module")
def site(spark):
    return catalog(
        spark,
        subject=[(i, name, f"s{i}", "", is_del) for i, name, is_del in SERIES],
        tag=ENTRIES["tag"],
        admin_account=[(i, name, "made up", False, is_del) for i, name, is_del in ENTRIES["admin"]],
        topic=[topic_row(i + 100, subject_id=i % 14, title=name or "-", is_del=i % 7 == 6) for i, name in enumerate(NAMES * 6)],
    )


def test_each_search_gets_the_page_that_it_asked_for(spark, site):
    asked = [(scope, keyword, is_del, page) for scope in ENTRIES for keyword in KEYWORDS for is_del in (None, True) for page in (None, 1, 9)]
    odd = [("page", "x", None, None), ("tag", "x", None, -1), ("tag", "rust", False, 0)]
    log = table(spark, "search_requests", [(i, None, *search) for i, search in enumerate(asked + odd)])
    found = searches.answer_searches(site, log).collect()
    pages: dict[tuple, list] = {}
    for row in found:
        pages.setdefault(tuple(row[:4]), []).append(row)
    assert set(pages) == {(scope, keyword or "", bool(is_del), page or 0) for scope, keyword, is_del, page in asked}

    for (scope, keyword, is_del, page), rows in pages.items():
        found = sorted((entry for entry in ENTRIES[scope] if entry[2] == is_del and matches(keyword, entry[1], scope in ("tag", "admin"))), reverse=True)
        if scope == "topic":
            found = [entry for entry in TOPICS if entry[2] == is_del and (matches(keyword, entry[1]) or matches(keyword, entry[3]))][::-1]
        expected = [(pos, i, name) for pos, (i, name, *_) in enumerate(found[page * 30 : page * 30 + 30], start=1)] or [(0, None, None)]
        assert sorted((r.pos, r.id, r.name) for r in rows) == expected, (scope, keyword)
        assert {(r.total_records, r.total_pages) for r in rows} == {(len(found), -(-len(found) // 30))}
    past_end = pages["tag", "", False, 9][0]
    assert (past_end.pos, past_end.id, past_end.name) == (0, None, None)
    assert past_end.total_records == pages["tag", "", False, 0][0].total_records > 30
    assert len(pages["tag", "", False, 1]) == past_end.total_records - 30


def test_an_empty_log_and_an_empty_catalog(spark, site):
    log = table(spark, "search_requests", [(1, None, "tag", "a", None, None)])
    assert searches.answer_searches(site, log.limit(0)).count() == 0
    assert [tuple(row) for row in searches.answer_searches(catalog(spark), log).collect()] == [("tag", "a", False, 0, 0, None, None, 0, 0)]
