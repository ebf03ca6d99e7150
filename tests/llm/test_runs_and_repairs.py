"""Periodic runs, conversation repair and the quality classifier against brute force and held-out texts."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest

from contentlake.llm import periodic_runs, quality_classifier, turn_grammar, turn_repair
from contentlake.llm.turn_grammar import CUT, DROP, FINE, NEXT, ROLES


def runs_by_comparison(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, end, period) by trying every period; the first one of a stretch is its smallest."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((*stretch, period) for stretch, period in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_words(draw: random.Random, depth: int = 0) -> list[int]:
    """Words that repeat themselves, with repetitions inside the repeated part."""
    unit = [draw.randint(0, draw.choice([1, 2, 5, 100])) for _ in range(draw.randint(1, 40))]
    if depth < 3 and draw.random() < 0.6:
        unit = repetitive_words(draw, depth + 1) + unit
    length = min(1000, int(len(unit) * draw.choice([1, 2.9, 3, 3.3, 4, 7])) + draw.randint(0, 2))
    return [unit[i % len(unit)] for i in range(length)]


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_trying_every_period(seed):
    draw = random.Random(seed)
    for _ in range(25):
        texts = [sum((repetitive_words(draw) for _ in range(draw.randint(0, 3))), [])[:1200] for _ in range(3)]
        expected, before = [], 0
        for text in texts:
            expected += [(start + before, end + before, period) for start, end, period in runs_by_comparison(text)]
            before += len(text)
        runs = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), np.array([len(text) for text in texts]))
        assert [tuple(run) for run in runs.tolist()] == expected


def test_a_run_is_found_only_if_long_enough(spark):
    unit = [f"w{i}" for i in range(10)]
    texts = {1: unit * 3, 2: (unit * 3)[:-1], 3: ["a"] * 24, 4: ["a"] * 23, 5: ["x", *unit * 4, "y"]}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert {i: r.strongest and tuple(r.strongest) for i, r in found.items()} == {1: (0, 30, 10), 2: None, 3: (0, 24, 1), 4: None, 5: (1, 40, 10)}
    assert found[5].collapsed == " ".join(["x", *unit, "y"])
    assert found[2].collapsed == " ".join(texts[2])


def test_runs_of_odd_rows(spark):
    rows = [(1, None, "c"), (2, "", "c"), (3, " \t\n", "c"), (None, "a " * 50_000, "c"), (4, "a b " * 30, "c"), (4, "a b " * 30, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.collapse_runs(docs)
    assert sorted((r.n_words, r.collapsed) for r in found.collect()) == [(0, "")] * 3 + [(30, "a b")] * 2 + [(50_000, "a")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def edits_by_search(symbols: list[int]) -> tuple[int, str]:
    """The cheapest edits and the first of them in the alphabet, by trying ways in that order."""
    ways = [(0, "", 0, turn_grammar.START)]
    done = set()
    while True:
        cost, letters, at, state = heapq.heappop(ways)
        if at == len(symbols) and state in turn_grammar.ACCEPTED:
            return cost, letters
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in "ua":
            if role in NEXT[state]:
                heapq.heappush(ways, (cost + 5, letters + "I", at, NEXT[state][role]))
        if at < len(symbols):
            role, fault = ROLES[symbols[at] // 3], symbols[at] % 3
            heapq.heappush(ways, (cost + 2, letters + "D", at + 1, state))
            for new, price, letter in ((role, 0, "K"), ("u", 1, "R"), ("a", 1, "R")):
                if fault != DROP and new in NEXT[state]:
                    heapq.heappush(ways, (cost + price + 5 * (fault == CUT), letters + letter, at + 1, NEXT[state][new]))


@pytest.mark.parametrize("least_pairs", [2, 8])
def test_edits_equal_a_search_of_all_ways(monkeypatch, least_pairs):
    monkeypatch.setattr(turn_grammar, "MIN_PAIRS", least_pairs)
    draw = random.Random(least_pairs)
    conversations = [
        [draw.randrange(turn_grammar.N_SYMBOLS) if draw.random() < 0.4 else (3, 6)[i % 2] for i in range(draw.randint(0, 14))] for _ in range(400)
    ]
    found = turn_grammar.cheapest_edits(conversations)
    assert found == [edits_by_search(own) for own in conversations]


def test_compressed_symbols_spell_the_sequence():
    draw = random.Random(1)
    symbols = np.array([-1 if draw.random() < 0.1 else draw.choice([3, 3, 3, 6]) for _ in range(2000)])
    short, rules = turn_grammar.compress(symbols)

    def spell(symbol: int) -> list[int]:
        return [symbol] if symbol < turn_grammar.N_SYMBOLS else sum(map(spell, rules[symbol - turn_grammar.N_SYMBOLS]), [])

    assert rules and len(short) < len(symbols) / 2
    assert sum(map(spell, short.tolist()), []) == symbols.tolist()


def test_faults_and_repairs(spark):
    # Made-up conversations.
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 3, "assistant", "Hello!"), (1, 4, "user", "Bye"), (1, 5, "assistant", " "),
        (2, 0, "system", "Be kind."), (3, None, None, None), (4, 7, "user", "Why?"), (4, None, "tool", "Because."),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    others = spark.createDataFrame([(1,), (5,), (5,)], "conv_id long")
    rows = {r.conv_id: r for r in turn_repair.repair_conversations(frame, others).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[1][1:-1] == (1, 1, 1, 1, 1, 6, "KKDDD")
    assert [tuple(turn) for turn in rows[1].repaired] == [("user", "Hi."), ("assistant", "Hello!")]
    assert rows[2][1:-1] == (0, 0, 0, 0, 0, 2, "D")
    assert rows[3][1:] == (0, 1, 0, 0, 0, 2, "D", [])
    assert rows[4].audit == "RR" and [turn.role for turn in rows[4].repaired] == ["user", "assistant"]
    assert rows[5][1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert turn_repair.repair_conversations(frame.limit(0)).count() == 0


def test_every_repaired_conversation_is_well_formed():
    draw = random.Random(5)
    conversations = [[(draw.choice(["user", "assistant", "system", ""]), draw.choice(["", "a", "b.", "c?"])) for _ in range(draw.randint(0, 9))] for _ in range(200)]
    costs = {None: FINE, "truncated": CUT, "blank": DROP, "duplicate": DROP}
    symbols = [[3 * ROLES.index(role[:1]) + costs[fault] for (role, _), fault in zip(own, turn_repair.faults(own))] for own in conversations]
    for own, (_, edits) in zip(conversations, turn_grammar.cheapest_edits(symbols)):
        roles = [role for role, _ in turn_grammar.edited(own, edits)]
        rest = roles[1:] if roles[:1] == ["system"] else roles
        assert rest == ["user", "assistant"] * (len(rest) // 2) and (rest or not roles)


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up sentences (1) and shouted or littered ones (0), with words of their own in every text."""
    draw = random.Random(2)

    def text(good: bool) -> str:
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(draw.randint(8, 60))]
        return " ".join(words) + "." if good else draw.choice([" ".join(words).upper(), " ".join(f"{w}###" for w in words), f"{words[0]} " * 40])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int").cache()


def test_quality_of_unseen_texts(rated):
    model = quality_classifier.train(quality_classifier.examples(rated, rated.where("doc_id < 400").select("doc_id", "quality")))
    scored = quality_classifier.score(rated, model).join(rated, "doc_id").where("doc_id >= 400").collect()
    assert np.mean([(row.score >= 0.3) == (row.quality == 1) for row in scored]) > 0.97
    assert all(0 <= row.score <= 1 for row in scored)


def test_quality_of_odd_rows(spark, rated):
    labels = rated.select("doc_id", "quality")
    odd = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, "", 2), (None, "word " * 50_000, 3)], "doc_id long, text string, score int")
    for known in (labels, labels.where("quality = 1"), labels.limit(0), labels.where("doc_id < 3")):
        model = quality_classifier.train(quality_classifier.examples(rated, known))
        scores = quality_classifier.score(odd, model).collect()
        assert len(scores) == 4 and all(0 <= row.score <= 1 for row in scores)
    assert quality_classifier.score(odd.limit(0), model).count() == 0


def test_the_sample_is_bounded_and_counts_equal_texts_once(spark):
    copies = spark.range(5000).selectExpr("id as doc_id", "if(id % 2 = 0, 'the same text', concat('text ', id)) as text", "cast(id % 3 > 0 as int) as quality")
    sample = quality_classifier.examples(copies, copies.select("doc_id", "quality"), max_examples=1000)
    assert 400 < sample.count() < 600
    assert [row.good for row in sample.where("text = 'the same text'").collect()] == [False]
