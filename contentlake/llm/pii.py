"""Find personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Spans of a strict format are always found (the base). Two loose generators propose further,
overlapping spans: written-out addresses, numbers with a typing error or without a country code.
Gradient-boosted trees judge these by their format and the text around them, and a threshold per
kind, calibrated on examples that the trees did not see, selects those to redact.

Numbers in lists and logs stand side by side, so every run of neighbouring digit groups with a fitting
number of digits is proposed, and the trees choose among them.

The trees are trained on examples made from base spans in their own surroundings: the span itself
and a damaged twin count as personal, alone or behind another number. Parts of them do not, nor do dates,
prices, versions and plain numbers put in their place, or parts of those. All examples of the distinct texts are
used, a third of the texts for calibration, unless the caller sets a limit. Texts are read once; what is kept of
them is spans and numbers.

Defined cases: null texts are empty and hold nothing; fewer examples than ``MIN_EXAMPLES`` for training or
calibration train no model, and only the base is found; repeated rows give repeated results; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.session import materialize

KINDS = ("email", "ip", "card", "phone")
MIN_EXAMPLES = 100
#: So many examples are one task's share when the trees are trained.
TASK_EXAMPLES = 50_000
STEPS = 10_000

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_WRITTEN_EMAIL = re.compile(
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}"
)
_NUMBER = re.compile(r"(?<![0-9])[+(]?[0-9](?:[ ().:/-]{0,2}[0-9]){6,}")
_GROUP = re.compile("[0-9]+")
_DIGIT_BEFORE, _DIGIT_AFTER = re.compile(r"[0-9][ ().:/-]{0,2}\Z"), re.compile(r"[ ().:/-]{0,2}[0-9]")
_CONTACT = re.compile(r"(?i)\b(?:tel|phone|mobile|call|fax|mail|contact|card|visa|credit|ip|address|server)\W{0,3}\Z")
_CODE = re.compile(r"(?i)(?:version|release|order|invoice|isbn|issn|id|no|token|key|hash|sha|price|total|date|page)\W{0,4}\Z")


def base_spans(text: str) -> list[Span]:
    """Spans of the strict formats as (kind, start, end), by start and then by kind."""
    spans = [("email", *at) for at in _emails(text)] if "@" in text else []
    if re.search("[0-9]", text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(n := part.lstrip("0")) <= 3 and int(n or 0) <= 255 for part in m[0].split("."))]
        spans += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits)]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @ outwards, so that long runs of letters cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def number_runs(text: str, start: int = 0, end: int | None = None) -> Iterator[tuple[int, int, int]]:
    """(start, end, digits) of the runs of neighbouring digit groups that have 7 to 19 digits."""
    for number in _NUMBER.finditer(text, start, len(text) if end is None else end):
        groups = [group.span() for group in _GROUP.finditer(text, *number.span())]
        for i, (first, _) in enumerate(groups):
            n_digits = 0
            for begin, stop in groups[i:]:
                n_digits += stop - begin
                if n_digits > 19:
                    break
                if n_digits >= 7:
                    yield first - (first > start and text[first - 1] in "+("), stop, n_digits


def candidates(text: str, base: list[Span]) -> Iterator[Span]:
    """Loosely formatted spans between the base spans; they may overlap, and be proposed as several kinds."""
    free = 0
    for begin, end in [*sorted((start, end) for _, start, end in base), (len(text), len(text))]:
        if free < begin:
            if "@" in text or "at)" in text or "at]" in text:
                yield from (("email", *m.span()) for m in _WRITTEN_EMAIL.finditer(text, free, begin))
            for start, stop, n_digits in number_runs(text, free, begin):
                if text.count(".", start, stop) == 3 and n_digits <= 12:
                    yield "ip", start, stop
                if n_digits >= 12:
                    yield "card", start, stop
                if n_digits <= 15:
                    yield "phone", start, stop
        free = max(free, end)


def features(kind: str, span: str, before: str, after: str) -> list[float]:
    """What the trees see: the kind, the span's format, and the text on both sides."""
    groups = [len(group) for group in re.findall("[0-9]+", span)] or [0]
    return [
        *(float(kind == k) for k in KINDS), float(sum(groups)), float(len(groups)), float(max(groups)), float(min(groups)),
        *(float(span.count(mark)) for mark in "+(.-/: "), float("@" in span), float(len(re.findall("[A-Za-z]", span))),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), float(before[-1:] in ('"', "'", "$", "€", "#", "=")),
        float(bool(_CONTACT.search(before))), float(bool(_CODE.search(before))),
        float(bool(_DIGIT_BEFORE.search(before))), float(bool(_DIGIT_AFTER.match(after))), float(groups[0]), float(groups[-1]),
    ]


def damaged(kind: str, span: str, random: Random) -> str:
    """A span as people mistype or disguise it."""
    if kind == "email":
        return span.replace("@", random.choice((" @ ", "(at)", "[at]", " [at] "))).replace(".", random.choice((".", "(dot)", " . ")))
    if kind == "phone":
        return re.sub(r"^\+[0-9]{0,3} ?", random.choice(("", "0", "(0)")), span)
    at = random.choice([m.start() for m in re.finditer("[0-9]", span)])
    return span[:at] + str(random.randrange(10)) + span[at + 1 :]


def other_number(random: Random) -> str:
    """A number that is not personal, in a usual format."""
    n = random.randrange
    return random.choice((
        f"{n(1990, 2040)}-{n(1, 13):02}-{n(1, 29):02} {n(24):02}:{n(60):02}", f"{n(1, 29)}/{n(1, 13)}/{n(1990, 2040)}",
        f"{n(10)}.{n(100)}.{n(10000)}", f"{n(1000, 10000)}.{n(1000):03}.{n(1000):03}", f"{n(10**7, 10**9)}.{n(100):02}",
        f"978-{n(10)}-{n(10**4, 10**5)}-{n(10**3)}-{n(10)}", f"{n(10**20, 10**26)}", f"{n(10**4)}:{n(10**4)}:{n(10**4)}",
        f"{n(1990, 2040)}-{n(1990, 2040)}", f"{n(100)} {n(100)} {n(100)} {n(100)} {n(100)}",
        *(str(n(10 ** (length - 1), 10**length)) for length in (n(7, 16), n(12, 20))), f"{n(1990, 2040)}-{n(1, 13):02}-{n(1, 29):02}T{n(24):02}:{n(60):02}:{n(60):02}",
    ))


def examples(kind: str, span: str, before: str, after: str, random: Random) -> Iterator[tuple[int, list[float]]]:
    """Labelled examples made from one base span in its surroundings: 1 for personal data, 0 for others."""
    twin = damaged(kind, span, random)
    behind = random.choice(("", f"{other_number(random)} ", f"{twin} "))
    yield 1, features(kind, span, before, after)
    yield 1, features(kind, twin, before, after)
    yield 1, features(kind, twin, before + behind, after)
    for text in (f"{behind}{twin}", other_number(random), other_number(random)):
        if text != twin:
            yield 0, features(kind, text, before, after)
        own = len(text) - len(twin) if text.endswith(twin) else len(text)  # without a digit or two the twin is still personal
        parts = [(start, end) for start, end, n_digits in number_runs(text) if end - start < len(text) and (start < own or n_digits < 9)]
        for start, end in random.sample(parts, min(3, len(parts))):
            yield 0, features(kind, text[start:end], before + text[:start], text[end:] + after)


def _scan(texts: pd.Series) -> pd.DataFrame:
    """Base spans, proposed spans with their features, and training examples of every text."""
    rows = []
    for text in texts:
        text = text or ""
        base = base_spans(text)
        around = lambda start, end: (text[max(0, start - 24) : start], text[end : end + 8])
        proposed = [
            {"kind": kind, "start": start, "end": end, "features": features(kind, text[start:end], *around(start, end))}
            for kind, start, end in candidates(text, base)
        ]
        made = [
            {"label": label, "features": values}
            for kind, start, end in base
            for label, values in examples(kind, text[start:end], *around(start, end), Random(f"{start} {text[start:end]}"))
        ]
        rows.append(([{"kind": kind, "start": start, "end": end} for kind, start, end in base], proposed, made))
    return pd.DataFrame(rows, columns=["base", "proposed", "examples"])


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SCANNED = (
    f"base {_SPANS}, proposed array<struct<kind:string,start:int,end:int,features:array<double>>>, "
    "examples array<struct<label:int,features:array<double>>>"
)


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    max_examples: int | None = None, precision: float = 0.9,
) -> DataFrame:
    """(doc_id, base, spans) for every row, with spans as structs (kind, start, end) in text order.

    ``spans`` holds the base and what the trees add. Positions are code points, ends exclusive.
    """
    scan = F.pandas_udf(_scan, _SCANNED)
    scanned = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), scan(text_col).alias("out"))
        .select("doc_id", "text_hash", "out.*"),
        "personal-data",
    )
    trained = _train(scanned, max_examples, precision)
    if trained is None:
        return scanned.select("doc_id", "base", F.col("base").alias("spans"))
    model, thresholds = trained
    limit = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(value)) for kind, value in thresholds.items()])
    added = (
        scanned.select("doc_id", "text_hash", F.inline("proposed")).distinct()
        .withColumn("vector", array_to_vector("features")).transform(lambda df: _scored(model, df))
        .where(F.col("score") >= limit)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "score", "kind"))).alias("added"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return scanned.join(added, same, "left").select("doc_id", "base", F.pandas_udf(_combine, _SPANS)("base", "added").alias("spans"))


def _scored(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("score", vector_to_array("probability")[1])


def _draw(scanned: DataFrame, max_examples: int | None = None) -> DataFrame:
    """(label, vector, kind, held_out): all examples of the distinct texts.

    With ``max_examples``, at most so many to train with, and as many that are held out, drawn by hash.
    """
    texts = scanned.where(F.size("examples") > 0).select("text_hash", "examples").dropDuplicates(["text_hash"])
    examples = texts.select("text_hash", F.posexplode("examples").alias("position", "example"), _held_out(F.col("text_hash")).alias("held_out"))
    if max_examples is not None:
        drawn = examples.orderBy(F.xxhash64("text_hash", "position"))
        examples = drawn.where("held_out").limit(max_examples).unionByName(drawn.where("not held_out").limit(max_examples))
    kind = F.array_position(F.slice("example.features", 1, len(KINDS)), 1.0) - 1
    return examples.select("example.label", array_to_vector("example.features").alias("vector"), kind.alias("kind"), "held_out")


def _train(scanned: DataFrame, max_examples: int | None, precision: float) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """The trees, and per kind the lowest score from which held-out examples are personal often enough.

    Scores are counted in steps of 1 / ``STEPS``, so that any number of examples gives a small table.
    """
    examples = materialize(_draw(scanned, max_examples), "personal-examples")
    sizes = dict(examples.groupBy("held_out").count().collect())
    if min(sizes.get(True, 0), sizes.get(False, 0)) < MIN_EXAMPLES:
        return None
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=5, seed=1)
    model = trees.fit(examples.where("not held_out").coalesce(sizes[False] // TASK_EXAMPLES + 1))
    step = F.floor(F.col("score") * STEPS).alias("step")
    counted = _scored(model, examples.where("held_out")).groupBy("kind", step).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("right")).collect()
    thresholds = {}
    for position, kind in enumerate(KINDS):
        n, right, best = 0, 0, 2.0  # no score reaches 2
        for row in sorted((row for row in counted if row.kind == position), key=lambda row: -row.step):
            n, right = n + row.n, right + row.right
            if right >= precision * n:
                best = max(row.step / STEPS, 0.5)
        thresholds[kind] = best
    return model, thresholds


def _held_out(text_hash: Column) -> Column:
    """A third of the documents, chosen by hash."""
    return F.pmod(F.xxhash64(text_hash, F.lit("held out")), F.lit(3)) == 0


def _combine(base: pd.Series, added: pd.Series) -> pd.Series:
    """Base spans and added ones in text order; of added spans that overlap, the better-scored or else the shorter one."""
    rows = []
    for own, more in zip(base, added):
        kept = []
        for span in more if more is not None else []:
            if kept and span["start"] < kept[-1]["end"]:
                kept[-1] = max(kept[-1], span, key=lambda s: (round(s["score"], 2), s["start"] - s["end"]))
            else:
                kept.append(span)
        spans = [*own, *kept]
        rows.append([{k: s[k] for k in ("kind", "start", "end")} for s in sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"])))])
    return pd.Series(rows, dtype=object)
