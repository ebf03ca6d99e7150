"""The text operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row
from pyspark.sql import functions as F

from contentlake.llm import (
    chat_format, decontaminate, graph, html_extract, line_dedup, lm_score, pii, quality_rules, queries, sentencepiece_codec,
    simhash, url_filter,
)

DOCS = "doc_id long, text string, lang string"
LONG_LINE = "this line stands in several documents"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long, repeated and tied rows, with a column that clashes."""
    rows = [
        (1, None, "en"), (2, "", "en"), (3, " \t\n\n", None), (4, "word " * 30_000, "en"), (5, "a\nb", "fr"),
        (5, "a\nb", "fr"), (None, "no id", "en"), (None, None, None),
    ]
    return spark.createDataFrame(rows, DOCS).withColumn("n_lines", F.lit("clash"))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_lines_stay_in_the_largest_document(spark):
    texts = {1: f"a\n{LONG_LINE}\nb", 2: f"  {LONG_LINE.upper()}\t", 3: f"{LONG_LINE}\n{LONG_LINE}\nshort", 4: "short\nshort", 5: "short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    slim = line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs)).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in slim} == {
        1: ("a\nb", 3, 1), 2: ("", 1, 1), 3: (texts[3], 3, 0), 4: (texts[4], 2, 0), 5: (texts[5], 1, 0),
    }


def test_line_dedup_equals_brute_force(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    lines = {r.doc_id: (r.text or "").split("\n") for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}

    def key(line):
        return re.sub("[A-Z]", lambda letter: letter[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, own in lines.items():
        for line in own:
            holders[key(line)].add(doc_id)
    expected = {}
    for doc_id, own in lines.items():
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        expected[doc_id] = (len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.dedup_lines(spark, tables).collect()} == expected
    assert any(dropped for _, dropped, _ in expected.values())


def test_keep_bitmaps_count_runs(spark):
    docs = spark.createDataFrame([(i, f"x\n{LONG_LINE}\n{LONG_LINE}\ny\n{LONG_LINE}\nz") for i in (1, 2, 3)], "doc_id long, text string")
    runs = {r.doc_id: r.keep_runs for r in line_dedup.keep_bitmaps(docs).collect()}
    assert runs == {1: [1, 2, 1, 1], 2: [1, 2, 1, 1]}


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    slim = line_dedup.apply_keep_bitmaps(odd_docs, line_dedup.keep_bitmaps(odd_docs))
    assert slim.count() == odd_docs.count()
    assert slim.agg(F.sum("n_dropped")).first()[0] == 0
    assert line_dedup.apply_keep_bitmaps(no_docs, line_dedup.keep_bitmaps(no_docs)).count() == 0


def test_quality_measures_equal_counts_by_hand(spark):
    phrase = "one two three four five six seven eight"
    rows = [(1, f"{phrase} x {phrase} nine", "en"), (2, "a # b%\nsame line\n same\nsame line", "en"), (3, "é " * 19 + "é", "en"), (4, "a " * 12, "en")]
    measured = {r.doc_id: r.measures for r in quality_rules.measure(spark.createDataFrame(rows, DOCS)).collect()}
    assert [measured[i].n_repeat_words for i in (1, 2, 3, 4)] == [16, 0, 20, 12]
    assert (measured[2].n_words, measured[2].word_chars, measured[2].n_symbols, measured[2].n_dup_lines) == (8, 24, 2, 1)
    assert [measured[i].base_failed for i in (1, 2, 3, 4)] == [True, True, True, True]


@pytest.mark.parametrize("failures, trials", [(0, 10), (0, 400), (3, 400), (12, 400), (30, 400), (0, 0)])
def test_binomial_bound_is_exact(spark, failures, trials):
    share, risk = 0.05, 0.01
    tail = sum(math.comb(trials, i) * share**i * (1 - share) ** (trials - i) for i in range(failures + 1))
    got = spark.range(1).select(quality_rules.at_most(F.lit(failures).cast("long"), F.lit(trials).cast("long"), share, risk)).first()[0]
    assert got == (tail <= risk and failures < trials * share)


def test_cutoffs_reject_junk_and_need_evidence(spark):
    """Good and bad texts made up for the test; one language has too few labels."""
    words = [f"w{i}" for i in range(200)]
    shuffled = lambda i: " ".join(random.Random(i).sample(words, 40))
    rows = [(i, shuffled(i), "en") for i in range(600)] + [(1000 + i, shuffled(i).replace(" ", "## "), "en") for i in range(60)]
    rows += [(2000 + i, shuffled(i).replace(" ", "## "), "fr") for i in range(5)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 1000, 1).otherwise(0).alias("quality"))
    measured = quality_rules.measure(docs)
    judged = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, labels))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert kept == {*range(600), *range(2000, 2005)}


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, None), (4, 1), (4, 0)], "doc_id long, quality int")
    for docs in (odd_docs, no_docs):
        measured = quality_rules.measure(docs)
        judged = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, labels))
        assert judged.count() == docs.count()
        assert judged.where("kept").count() == 0


def test_url_rules(spark):
    rules = [url_filter.site_rule("net", "/", "block"), url_filter.site_rule("example.net", "/en", "allow"), url_filter.word_rule("pills", "block")]
    urls = {
        "http://A.Example.NET/english?x": "example.net/en", "http://example.net/EN": "net/", "http://net": None, "http://planet/": None,
        "http://cheap-pills.org/": "pills", "http://pillsbury.org/": None, "no scheme": None, None: None, "": None, "http://b.net/\n": "net/",
    }
    table = spark.createDataFrame([(url,) for url in urls] * 2, "url string")
    judged = {r.url: r.rule for r in url_filter.judge_urls(table, url_filter.rule_table(spark, rules)).collect()}
    assert judged == {url: rule for url, rule in urls.items() if rule}
    assert url_filter.judge_urls(table.limit(0), url_filter.rule_table(spark, rules)).count() == 0


def test_unwanted_hosts_of_every_category_are_blocked(spark, tmp_path):
    """Hosts made up for the test."""
    unwanted = ["free-bets.example.com", "m.ads-track.example.com", "poker.example.com", "xxx.example.com", "my-pharmacy.example.com", "scams.example.com"]
    wanted = ["alphabets.example.com", "loads.example.com", "soundtrack.example.com", "essex.example.com"]
    rows = [(i, f"http://{host}/a") for i, host in enumerate(unwanted + wanted)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    judged = {r.host: r.verdict for r in queries.filter_urls(spark, str(tmp_path)).collect()}
    assert judged == {**dict.fromkeys(unwanted, "block"), **dict.fromkeys(wanted, "allow")}


def test_html_extraction_learns_templates(spark):
    page = "<html><body><div>Welcome to this site</div><nav>Menu</nav><h1>T{0}</h1><p>Text &amp; more {0}<br>x<p>End {0}</p><div class='ad'>Buy {0}</div></body></html>"
    rows = [(i, "http://a.org/x", page.format(i)) for i in range(6)]
    rows += [(10, "http://b.org", page.format(10)), (11, None, None), (12, "http://c.org", ""), (13, "http://c.org/", "<p>cut <b>off</b> <a hre")]
    texts = {r.page_id: r.text for r in html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[3] == "T3\n\nText & more 3 x\n\nEnd 3"
    assert texts[10].startswith("Welcome to this site\n\nT10")  # nothing to compare it with
    assert (texts[11], texts[12], texts[13]) == ("", "", "cut off")


def test_long_pages_align_fast():
    """Two articles of 5,000 paragraphs each under one template, and two versions of one of them."""
    def page(texts):
        return html_extract.blocks(f"<div>Menu</div>{''.join(f'<p>{text}</p>' for text in texts)}<div>Imprint</div>")[0]

    first = [f"first {k}" for k in range(5000)]
    pages = page(first), page(f"second {k}" for k in range(5000)), page(["new", *first[:2500], "new", *first[2501:]])
    start = time.monotonic()
    assert [a.text for a, b in html_extract.align(pages[0], pages[1]) if a.text == b.text] == ["Menu", "Imprint"]
    versions = [a.text for a, b in html_extract.align(pages[0], pages[2]) if a.text == b.text]
    assert versions == ["Menu", *first[:2500], *first[2501:], "Imprint"]
    assert time.monotonic() - start < 2


def test_moved_and_repeated_blocks_align_in_order():
    a, b = (html_extract.blocks("".join(f"<p>{text}</p>" for text in texts))[0] for texts in ("xabcxdx", "abxcdxxy"))
    assert "".join(x.text for x, y in html_extract.align(a, b) if x.text == y.text) == "abcdx"
    assert html_extract.align(a, html_extract.blocks("")[0]) == []


def test_a_stub_does_not_hide_the_template(spark):
    page = "<html><body><div>Welcome to this site</div><h1>T{0}</h1><p>A text of its own about {0} things</p></body></html>"
    rows = [(i, "http://a.org/x", page.format(i)) for i in range(9)] + [(9, "http://a.org/", "<html><body></body></html>")]
    texts = {r.page_id: r.text for r in html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (texts[3], texts[9]) == ("T3\n\nA text of its own about 3 things", "")


def test_versions_of_one_article_are_no_template(spark):
    """One article in versions that each have another paragraph edited."""
    parts = [f"Paragraph {name} tells its own part of the story" for name in "abcdef"]
    versions = [["Title", *(part + " (edited)" * (i == k) for i, part in enumerate(parts))] for k in range(6)]
    rows = [(k, "http://a.org/x", "<html><body>" + "".join(f"<p>{part}</p>" for part in parts) + "</body></html>") for k, parts in enumerate(versions)]
    for n in (3, 6):
        pages = spark.createDataFrame(rows[:n], "page_id long, url string, html string")
        assert {r.page_id: r.text for r in html_extract.extract(pages).collect()} == {k: "\n\n".join(versions[k]) for k in range(n)}


def test_only_whole_names_exclude_and_never_the_article():
    def kept(html):
        return [node.text for node in html_extract.blocks(html)[1] if not node.excluded]

    assert kept("<body class='has-sidebar'><div class='content no-comments'><h1>T</h1><p>x</div><div class='big ad'>Buy</div>") == ["T", "x"]
    assert kept("<section id='related-work'>Work</section><section id='related'>Other</section>") == ["Work"]
    assert kept("<form class='sidebar'><nav>Menu</nav><main class='popup'><p>Text</main></form><form>Search</form>") == ["Text"]


def test_sentencepiece_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        agenda = sentencepiece_codec.Agenda(file.read())
    pick = random.Random(1)
    texts = ["", " ", "  a ", "a\nb\t", "▁a▁▁b", "日本語 テスト 🙂", "\x00\x01", "<s> </s><0x0A>", "x" * 3000]
    texts += ["".join(pick.choice("aeinrst lhdcé") for _ in range(n)) for n in range(1, 300, 7)]
    texts += ["".join(pick.choice("aeinrstlhdcm") for _ in range(n)) for n in range(60, 400, 7)]
    coded = agenda.encode(texts)
    assert [ids for ids, _ in coded] == agenda.library.encode(texts)
    assert not any(corrected for _, corrected in coded)


def test_sentencepiece_of_odd_rows(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_codec.encode_and_decode(odd_docs, path).collect()
    assert len(coded) == odd_docs.count()
    assert {r.doc_id: r.decoded for r in coded if r.doc_id in (1, 2, 4)} == {1: "", 2: "", 4: "word " * 30_000}
    assert sentencepiece_codec.encode_and_decode(no_docs, path).count() == 0


def test_chat_turns_come_back_from_the_output():
    """Texts made up of control strings and escapes."""
    pick = random.Random(2)
    pieces = ["\\", "<", "[", "s>", "INST]", "<|im_end|>", "|im_end|>", "<|im_start|>", "\n", "a", "</s>"]
    for _ in range(500):
        turns = [(role, "".join(pick.choices(pieces, k=pick.randrange(8)))) for role in ("user", "assistant", "assistant")]
        output, spans = chat_format.locate(turns, chat_format.tagged)
        assert chat_format.read_back(output) == turns
        assert [chat_format.unescape(output[a:b]) for _, _, a, b in spans] == [text for _, text in turns]


def test_templates_that_rewrite_history_are_flagged():
    last_only = lambda turns: "".join(f"{role}:{text}\n" for role, text in turns[-1:])
    assert chat_format.locate([("user", "a"), ("assistant", "b")], last_only) == ("assistant:b\n", None)


def test_chats_of_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "x"), (2, None, None, "x"), (None, 0, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: (r.n_turns, r.turns, r.loss) for r in chat_format.read_outputs(chat_format.format_conversations(turns)).collect()}
    assert read == {1: (2, "user\n\nassistant\nb\n", "b"), 2: (2, "\nx\n\nx\n", ""), None: (1, "user\n\n", "")}


@pytest.mark.parametrize("text", ["", " \t ", "One", "one two THREE", "a b c d", "É b\vc  d e\u00a0f " * 9, "x y z w v " * 40 + "end"])
def test_fingerprints_equal_a_plain_count_of_bits(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    assert simhash.fingerprint(text) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force():
    pick = np.random.default_rng(3)
    prints = pick.integers(0, 2**63, 300, dtype=np.uint64)
    near = prints[:150] ^ (np.uint64(1) << pick.integers(0, 64, 150).astype(np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 150).astype(np.uint64))
    prints = np.unique(np.concatenate([prints, near, near ^ np.uint64(0b11100001)]))
    linked = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    reach = linked.copy()
    for _ in range(10):
        reach = reach @ linked
    assert (simhash.groups(prints, 4) == reach.argmax(1)).all()


def test_simhash_links_miss_none(spark, monkeypatch):
    """Buckets are cut into parts of a few fingerprints, so that parts are compared as well."""
    monkeypatch.setattr(simhash, "PART", 5)
    pick = random.Random(4)
    prints = {pick.getrandbits(63) for _ in range(100)}
    center = pick.getrandbits(63)
    prints |= {center ^ sum(1 << bit for bit in pick.sample(range(63), 3)) for _ in range(60)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in graph.components(simhash.links(table)).collect()}
    ordered = np.array(sorted(prints), np.uint64)
    expected = {int(p): int(ordered[at]) for p, at in zip(ordered, simhash.groups(ordered, 4))}
    assert {p: roots.get(p, p) for p in prints} == expected


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in graph.components(links).collect()} == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.fingerprint == 0} == {1}
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("one_in", [1, 8, 1000])
def test_language_scores_equal_a_plain_model(spark, monkeypatch, one_in):
    """Keys are looked up in place, joined by hash, or both."""
    monkeypatch.setattr(lm_score, "COMMON_ONE_IN", one_in)
    texts = ["the cat sat on the mat", "The cat sat\non the hat", "the dog sat  on the mat ", "the cat sat on the cat", "the cat the cat", "", None, "zq\U0001F642 猫猫"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = [["<s>", *(text or "").lower().replace("猫", " 猫 ").split()] for text in texts]
    words = Counter(word for text in split for word in text[1:])
    words["<s>"] = sum(len(text) > 1 for text in split)
    pairs = Counter(pair for text in split for pair in zip(text, text[1:]))
    total = sum(words.values()) - words["<s>"]

    def plain(text):
        own = Counter(zip(text, text[1:]))
        others = {pair: pairs[pair] - own[pair] for pair in own}
        return sum(
            n * math.log(others[pair] / words[pair[0]] if others[pair] >= 1 else 0.4 * words[pair[1]] / total) for pair, n in own.items()
        )

    scores = {r.doc_id: (r.n_words, r.log_score) for r in lm_score.score(docs).collect()}
    assert {i: n for i, (n, _) in scores.items()} == {i: len(text) - 1 for i, text in enumerate(split)}
    assert [scores[i][1] for i in range(len(texts))] == pytest.approx([plain(text) for text in split])


def test_language_scores_see_the_order_of_words(spark):
    """Sentences made up for the test; the last text holds the words of the first in senseless order."""
    prose = "we walked along the river until the rain began and then went home"
    shuffled = " ".join(random.Random(1).sample(prose.split(), len(prose.split())))
    docs = spark.createDataFrame([(i, prose) for i in range(9)] + [(9, shuffled)], "doc_id long, text string")
    means = {r.doc_id: r.mean_score for r in lm_score.score(docs).collect()}
    assert means[9] < means[0] - 2


def test_a_text_that_occurs_twice_scores_higher(spark):
    pick = random.Random(7)
    texts = [" ".join(f"w{pick.randrange(400)}" for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, *texts[:10]])), "doc_id long, text string")
    means = {r.doc_id: r.mean_score for r in lm_score.score(docs).collect()}
    twice = {*range(10), *range(60, 70)}
    assert min(means[i] for i in twice) > max(means[i] for i in means if i not in twice) + 1


def test_language_scores_of_odd_rows(odd_docs, no_docs):
    assert lm_score.score(odd_docs).count() == odd_docs.count()
    assert lm_score.score(no_docs).count() == 0


def test_benchmark_passages_equal_brute_force(spark):
    pick = random.Random(5)
    items = [[pick.choice("abcde") for _ in range(n)] for n in (3, 9, 10, 14, 30)] + [["same"] * 12]
    texts = []
    for _ in range(80):
        item, words = pick.choice(items), [pick.choice("abcde") for _ in range(pick.randrange(40))]
        start = pick.randrange(len(item))
        texts.append(words + item[start : start + pick.randrange(4, 20)] + words[:5])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, ", ".join(t).upper()) for i, t in enumerate(items)] + [(9, None), (8, "...")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, set(r.item_ids)) for r in decontaminate.find_passages(docs, bench).collect()}
    for i, text in enumerate(texts):
        hit, ids = set(), set()
        for number, item in enumerate(items):
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
            starts = [k for k in range(len(text) - n + 1) if tuple(text[k : k + n]) in windows]
            hit.update(k + j for k in starts for j in range(n))
            ids |= {number} if starts else set()
        assert found[i] == (len(text), len(hit), ids)


def test_benchmark_search_of_odd_rows(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(1, "word " * 20)], "item_id long, text string")
    found = decontaminate.find_passages(odd_docs, bench).collect()
    assert [(r.n_words, r.n_hit) for r in found if r.doc_id == 4] == [(30_000, 30_000)]
    assert len(found) == odd_docs.count()
    assert decontaminate.find_passages(odd_docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_passages(no_docs, bench).count() == 0


def test_base_spans():
    """Addresses and numbers made up for the test; the card number is a public test number."""
    text = "é a.b@c-d.org, 10.0.0.1 and 999.1.1.1; 4111 1111 1111 1111 or +1 (555) 010-9999."
    assert [(kind, text[start:end]) for kind, start, end in pii.base_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def contacts(n: int) -> list[tuple[int, str]]:
    """Contacts and numbers made up for the test."""
    part = lambda i, k: str(random.Random(i * 31 + k).randrange(100, 1000))
    return [(i, f"write to u{i}@mail.org or call +1 (555) {part(i, 1)}-{part(i, 2)}9 from 10.1.{i % 200}.7, card 4111 1111 1111 1111 now") for i in range(n)]


def test_trees_add_damaged_spans_and_leave_other_numbers(spark):
    """One mistyped card number, and phone numbers without a country code, also behind other numbers."""
    texts = {
        900: ("she paid with card 4111 1111 1111 1112 yesterday", ["4111 1111 1111 1112"]), 901: ("on 2024-01-15 10:22 we met", []), 902: (None, []),
        903: ("please call (555) 123-4567 now", ["(555) 123-4567"]), 904: ("call 192.168.0.1 (555) 123-4567", ["192.168.0.1", "(555) 123-4567"]),
        905: ("log 2024-05-01 (555) 123-4567", ["(555) 123-4567"]),
    }
    docs = spark.createDataFrame(contacts(300) + [(i, text) for i, (text, _) in texts.items()], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert [s.kind for s in spans[5]] == ["email", "phone", "ip", "card"]
    assert {i: [(text or "")[s.start : s.end] for s in spans[i]] for i, (text, _) in texts.items()} == {i: found for i, (_, found) in texts.items()}


@pytest.mark.parametrize("n_texts", [1, 3, 80])
def test_personal_data_in_a_few_often_repeated_texts(spark, n_texts):
    texts = [text for _, text in contacts(n_texts)]
    docs = spark.range(6000).select("id", F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % n_texts + 1).cast("int")).alias("text"))
    found = pii.find_personal_data(docs, id_col="id", max_examples=50)
    assert found.where(F.size("spans") >= 4).count() == 6000


def test_examples_are_limited_exactly(spark):
    docs = spark.createDataFrame(contacts(200) + contacts(1) * 500, "doc_id long, text string")
    scanned = docs.select(F.xxhash64("text").alias("text_hash"), F.pandas_udf(pii._scan, pii._SCANNED)("text").alias("out")).select("text_hash", "out.*")
    assert dict(pii._draw(scanned, 150).groupBy("held_out").count().collect()) == {True: 150, False: 150}


def test_all_examples_are_used_without_a_limit(spark):
    """More examples than a single task takes; the second half of the texts is a copy."""
    example = F.struct(F.lit(1).alias("label"), F.array(*map(F.lit, [1.0, 0.0, 0.0, 0.0])).alias("features"))
    scanned = spark.range(10_000).select((F.col("id") % 5000).alias("text_hash"), F.array_repeat(example, 12).alias("examples"))
    assert sum(row["count"] for row in pii._draw(scanned).groupBy("held_out").count().collect()) == 60_000


def test_personal_data_of_odd_rows(odd_docs, no_docs):
    found = pii.find_personal_data(odd_docs).collect()
    assert len(found) == odd_docs.count() and not any(r.spans for r in found)
    assert pii.find_personal_data(no_docs).count() == 0


def test_pipeline_stages(spark, tmp_path):
    """Every stage takes odd tables and keeps the columns; texts are made up for the test."""
    import corpus_pipeline

    good = lambda seed: " ".join(random.Random(seed).sample([f"word{i}" for i in range(500)], 60))
    rows = [Row(doc_id=i, text=good(i % 20), lang="en", source=None, n_chars=5, measures="clash", _hash=1) for i in range(25)]
    rows += [Row(doc_id=i, text=text, lang=None, source="s", n_chars=None, measures=None, _hash=None) for i, text in ((30, None), (31, ""), (31, ""), (None, good(99)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, measures string, _hash int")
    spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, good(3)[:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {None, *range(20)} - {3}
