"""Word index, content search, tag suggestions and merges, redirects and incremental backups against brute force."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from contentlake.operators import redirects, related, tag_merge, tag_suggestions
from contentlake.plans import changes
from contentlake.sources import backup
from contentlake.sources.tables import Catalog
from contentlake.operators.views import published_ids

from .builders import catalog, table, topic_row
from .conftest import data_dir

BODIES = {
    1: ("Rust数据库 v2 a_b", "SQL数据 (sql) mysql sql-sql SQL"), 2: ("库", "数据库数据\r\n数 据 ÉTÉ été é"), 3: ("", "\n"),
    4: ("C++ and c++11, c++", "aa aa aa .net x.net"), 5: ("deleted sql", "sql"),
}
TAGS = ["sql", " SQL ", "aa aa", "C++", ".NET", "数据", "库", "Rust", "été", "++", "", "b", "a_b", "数据库 v2", "Eté"]


@pytest.fixture(scope="module")
def site(spark):
    return catalog(
        spark, subject=[(1, "s", "s", "", False)],
        topic=[topic_row(i, title=title or " ", is_del=i == 5) for i, (title, _) in BODIES.items()],
        topic_content=[(i, md, "") for i, (_, md) in BODIES.items()],
        tag=[(i, name, name == "b") for i, name in enumerate(TAGS)],
        topic_tag=[(1, 0, False), (1, 1, True), (4, 3, False), (4, 4, True)],
    )


def is_han(letter: str) -> bool:
    return "CJK UNIFIED" in unicodedata.name(letter, "")


def words(text: str) -> list[str]:
    found, run = [], ""
    for letter in text + "\n":
        kind = "han" if is_han(letter) else "word" if unicodedata.category(letter)[0] in "LM" or unicodedata.category(letter) == "Nd" else ""
        if run and kind != last:
            found += [run.lower()] if last == "word" else [run] if len(run) == 1 else [a + b for a, b in zip(run, run[1:])]
            run = ""
        if kind:
            run, last = run + letter, kind
    return found


def indexed(cat: Catalog) -> dict[tuple[str, int], tuple[int, int]]:
    bodies = cat.topic_content.select(F.col("topic_id").alias("id"), "md")
    counts: dict[tuple[str, int], list[int]] = {}
    for row in published_ids(cat).select("id", "title").join(bodies, "id").collect():
        for place, text in enumerate((row.title, row.md)):
            for word, n in Counter(words(text)).items():
                counts.setdefault((word, row.id), [0, 0])[place] = n
    return {key: tuple(n) for key, n in counts.items()}


def test_related_articles_broadcast_nothing_that_grows(spark, monkeypatch):
    plans = []

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(related, "materialize", noted)
    sets = spark.createDataFrame([(i, [1, 2] if i % 2 else [1]) for i in range(20)], "id long, tags array<int>")
    monkeypatch.setattr(related, "_tag_sets", lambda cat: sets)
    noted(related.related_topics(None), "result")
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


def test_tags_are_suggested_wherever_their_names_stand_alone(site):
    def word_character(letter: str) -> bool:
        return letter != "" and not is_han(letter) and (letter.isalpha() or letter.isdigit())

    def places(name: str, text: str) -> int:
        name, text = name.strip().lower(), text.lower()
        starts = [i for i in range(len(text)) if text.startswith(name, i)]
        return sum(
            (is_han(name[0]) or not word_character(text[i - 1 : i])) and (is_han(name[-1]) or not word_character(text[i + len(name) : i + len(name) + 1]))
            for i in starts
        )

    expected = {}
    for article, (title, md) in BODIES.items():
        for tag, name in enumerate(TAGS):
            if article != 5 and name != "b" and re.search(r"\w", name) and (article, tag) not in ((1, 0), (4, 3)):
                counts = places(name, title), places(name, md)
                if any(counts):
                    expected[article, tag] = counts
    assert expected[1, 1] == (0, 5) and expected[4, 2] == (0, 2) and expected[1, 5] == (1, 1)
    assert {(r.id, r.tag_id): (r.in_title, r.in_body) for r in tag_suggestions.tag_suggestions(site).collect()} == expected


def test_names_that_share_a_word_are_looked_up_together():
    """However many tags begin with one word, each of its places is compared once per length of name."""
    listed = [f"run-{i}" for i in range(1000)] + ["in run", "库存 run", "run-1库存"]
    kinds = [re.sub("[a-z0-9]", "a", re.sub("[库存]", "一", name)) for name in listed]
    names = tag_suggestions._Names(pa.table({"tag_id": range(len(listed)), "folded": listed, "kinds": kinds}))
    assert len(names.shapes["run"]) == 4
    text = "run-12 in run, run-123 run-7"
    assert names.places(text, re.sub("[a-z0-9]", "a", text)) == {"run-12": 1, "run-7": 1, "run-123": 1, "in run": 1}


def test_alike_tags_are_merged_once(spark):
    names = {1: "Sql", 2: " sql　", 3: "SQL", 4: "my sql", 5: "my  sql", 6: "ΣΑΣ", 7: "σας", 8: "sQl"}
    tag = table(spark, "tag", [(i, name, i == 1) for i, name in names.items()])
    links = [(1, 1, False), (1, 2, True), (1, 3, False), (2, 3, True), (3, 8, False), (3, 3, False), (4, 5, False), (4, 7, True)]
    change = tag_merge.tag_merge(tag, table(spark, "topic_tag", links))
    assert sorted(map(tuple, change.outcomes.collect())) == [(3, "SQL", 2, " sql　", 2), (7, "σας", 6, "ΣΑΣ", 0), (8, "sQl", 2, " sql　", 1)]
    new_links = sorted(map(tuple, change.tables["topic_tag"].collect()))
    assert new_links == [(1, 1, False), (1, 2, False), (2, 2, True), (3, 2, False), (4, 5, False), (4, 6, True)]
    assert {r.id for r in change.tables["tag"].where("is_del").collect()} == {1, 3, 7, 8}
    assert tag_merge.tag_merge(change.tables["tag"], change.tables["topic_tag"]).outcomes.count() == 0


def test_redirects_lead_to_present_addresses(spark):
    # Article 1 moved twice; 2 and 3 swapped; 4 took over an address of 1 and left it; 5 was deleted; 6 came back.
    now = {1: "c", 2: "three", 3: "two", 4: "four", 5: "gone", 6: "six"}
    site = catalog(
        spark, subject=[(1, "s", "main", "", False)], topic=[topic_row(i, slug=slug, is_del=i == 5) for i, slug in now.items()],
        topic_content=[(i, "", "") for i in now],
    )
    held = [(1, "a", 0), (1, "b", 1), (1, "c", 2), (2, "two", 0), (3, "three", 0), (2, "three", 1), (3, "two", 1), (4, "b", 2), (4, "four", 3)]
    held += [(5, "old", 0), (5, "gone", 1), (6, "six", 0), (6, "other", 1), (6, "six", 2)]
    frame = spark.createDataFrame([(i, 1, slug, since) for i, slug, since in held], "id long, subject_id int, slug string, since int")
    found = redirects.permalink_redirects(frame, site).collect()
    assert sorted(map(tuple, found)) == [("main", "a", 1, "main", "c"), ("main", "b", 4, "main", "four"), ("main", "other", 6, "main", "six")]


def test_a_backup_holds_only_changes_and_restores_all(spark, site, tmp_path):
    site.write(str(tmp_path / "full"))
    topic = site.topic.where("id <> 3").withColumn("title", F.when(F.col("id") == 1, "C++ ").otherwise(F.col("title")))
    current = site.with_tables(topic=topic.unionByName(table(spark, "topic", [topic_row(9)])), tag=site.tag.limit(0))
    report = {r.table_name: tuple(r)[1:] for r in backup.incremental_backup(spark, str(tmp_path / "full"), current, str(tmp_path / "changes")).collect()}
    assert report == {
        "topic": (1, 1, 1, 3, True), "tag": (0, 0, len(TAGS), 0, True), "subject": (0, 0, 0, 1, True),
        "topic_content": (0, 0, 0, 5, True), "topic_tag": (0, 0, 0, 4, True), "admin_account": (0, 0, 0, 0, True),
    }
    assert backup.read_changes(spark, str(tmp_path / "changes"), "topic").count() == 3


def test_backup_of_the_back_office_log(spark):
    report = changes.incremental_backup(spark, data_dir("sf0.001")).collect()
    assert len(report) == 6 and all(row.equal for row in report) and sum(row.added + row.changed for row in report) > 0
