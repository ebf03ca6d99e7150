"""Score texts by how likely a reader would call them good, with naive Bayes support vectors.

A text is described by which n-grams it holds, not by how often. Three kinds count: words, pairs of
words, and one to three neighbouring word shapes. A shape keeps a word's punctuation and shows whether its
letters are small or capital, so it tells about words never seen before; a word equal to the one before
has a shape of its own. N-grams are hashed to ``N_FEATURES`` numbers.

Training is done once, in one task, on a bounded sample of the labelled texts:

* Each n-gram is scaled by the logarithm of its share among good texts over its share among bad ones, as in
  naive Bayes. Rows are then brought to unit length, so that long texts aren't more certain than short ones.
* A linear model with squared hinge loss is fitted to these values by dual coordinate descent.
* A fifth of the sample is held back. On it, margins are turned into probabilities (Platt's method).

Scoring reads every text whole.

Defined cases: null and empty texts have no n-grams and get the score that follows from the intercept alone;
equal texts count once in training; texts labelled both good and bad count as bad; null labels are ignored;
without examples of both labels every score is the share of good ones (0.5 without any); repeated rows are
scored alike; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contentlake.llm.batches import text_blocks
from contentlake.llm.word_codes import coded_words

N_FEATURES = 1 << 18
#: At most this many texts are used for training, and this many n-grams of all of them together.
MAX_EXAMPLES, MAX_ENTRIES = 10_000, 20_000_000
HELD_BACK = 5
PENALTY, PASSES, SMOOTHING = 1.0, 12, 1.0

#: Letters and digits by kind; bytes beyond ASCII count as small letters.
_KINDS = bytes(
    ord("a") if byte > 127 or chr(byte).islower() else ord("A") if chr(byte).isupper() else ord("0") if chr(byte).isdigit() else byte
    for byte in range(256)
)
_REPEATED = re.compile(rb"([aA0])\1+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1 << 16)
def _shape_hash(kinds: bytes) -> int:
    """The hash of a word shape: its letters and digits by kind, runs of one kind as a single one."""
    return xxhash.xxh3_64_intdigest(_REPEATED.sub(rb"\1", kinds))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every text: numbers of texts, ascending, and numbers of n-grams."""
    codes, counts, spelled = coded_words(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled))[codes]
    shapes = np.fromiter((_shape_hash(word.translate(_KINDS)) for word in spelled), np.uint64, len(spelled))[codes]
    follows = text[1:] == text[:-1]
    shapes[1:][follows & (codes[1:] == codes[:-1])] = 1
    keys, rows = [], []
    for grams, longest in ((words, 2), (shapes, 3)):
        key, row = grams + np.uint64(longest), text
        for n in range(longest):
            if n:
                key = (key[:-1] * _MIX ^ key[:-1] >> np.uint64(31)) + grams[n:]
                same = row[:-1] == text[n:]
                key, row = np.where(same, key, 0), np.where(same, row[:-1], -1)
            keys.append(key[row >= 0] * _MIX >> np.uint64(46))
            rows.append(row[row >= 0])
    found = np.sort(np.concatenate(rows) * N_FEATURES + np.concatenate(keys).astype(np.int64))
    found = found[np.diff(found, prepend=-1) > 0]
    return found // N_FEATURES, found % N_FEATURES


def _fit_margins(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """A weight for every n-gram, and the intercept, by dual coordinate descent.

    Of an n-gram's weight, the factor from naive Bayes is part.
    """
    shares = []
    for label in (True, False):
        counts = np.bincount(np.concatenate([row for row, is_good in zip(rows, good) if is_good == label]), minlength=N_FEATURES)
        shares.append((counts + SMOOTHING) / (counts + SMOOTHING).sum())
    ratio = np.append(np.log(shares[0] / shares[1]), 1.0)
    rows = [np.append(row, N_FEATURES) for row in rows]
    values = [ratio[row] / np.linalg.norm(ratio[row]) for row in rows]
    # Both labels weigh the same in total, however rare one of them is.
    slack = np.where(good, (~good).mean(), good.mean()) * 2 * PENALTY
    sign, dual, weights = np.where(good, 1.0, -1.0), np.zeros(len(rows)), np.zeros(N_FEATURES + 1)
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            row, value = rows[i], values[i]
            slope = sign[i] * (weights[row] @ value) - 1 + dual[i] / (2 * slack[i])
            step = max(dual[i] - slope / (1 + 1 / (2 * slack[i])), 0.0) - dual[i]
            if step:
                dual[i] += step
                weights[row] += step * sign[i] * value
    return np.stack([weights, ratio])


def margin(model: np.ndarray, text: np.ndarray, grams: np.ndarray, n_texts: int) -> np.ndarray:
    """The margin of each text, given its distinct n-grams."""
    weights, ratio = model
    total = np.bincount(text, (weights * ratio)[grams], n_texts) + weights[-1]
    return total / np.sqrt(np.bincount(text, ratio[grams] ** 2, n_texts) + 1)


def _fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities, by Newton's method."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve, inputs = np.zeros(2), np.stack([margins, np.ones(len(margins))])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        bend = (inputs * (chance * (1 - chance) + 1e-9)) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, inputs @ (target - chance) - 1e-6 * curve)
        curve += np.clip(step, -5, 5)
    return float(curve[0]), float(curve[1])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each label with the distinct n-grams of its text."""
    for block in text_blocks(batches, -1):
        text, grams = ngrams(block.column(-1))
        ends = np.searchsorted(text, np.arange(block.num_rows + 1))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams, pa.int32()))
        yield pa.RecordBatch.from_arrays([*block.columns[:-1], lists], ["hash", "good", "grams"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row: the weights of the n-grams, slope and shift of the curve."""
    rows, good, n = [], [], 0
    for batch in batches:
        for label, grams in zip(batch.column("good").to_pylist(), batch.column("grams")):
            n += len(grams.values)
            if n <= MAX_ENTRIES:
                rows.append(grams.values.to_numpy())
                good.append(label)
    good = np.array(good, bool)
    held_back = np.arange(len(rows)) % HELD_BACK == 0
    model, slope, shift = np.zeros((2, N_FEATURES + 1)), 0.0, 0.0
    if all(np.unique(good[part]).size == 2 for part in (held_back, ~held_back)):
        model = _fit_margins([row for row, held in zip(rows, held_back) if not held], good[~held_back])
        held = [row for row, held in zip(rows, held_back) if held]
        margins = margin(model, np.repeat(np.arange(len(held)), [len(row) for row in held]), np.concatenate(held), len(held))
        slope, shift = _fit_curve(margins, good[held_back])
    elif len(good):
        shift = float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
    columns = [pa.array([values.tobytes()]) for values in model.astype(np.float32)]
    yield pa.RecordBatch.from_arrays([*columns, pa.array([slope]), pa.array([shift])], ["weights", "ratio", "slope", "shift"])


def examples(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """(hash, good, text) of distinct labelled texts.

    ``labels`` holds 1 for good and 0 for bad documents. Of more labels than ``max_examples``, those whose
    ids have the smallest hashes are used.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("_good"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(max_examples)
    labelled = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id")).select((F.col("_good") == 1).alias("good"), F.col(text_col).alias("text"))
    return labelled.groupBy(F.xxhash64("text").alias("hash")).agg(F.min("good").alias("good"), F.first("text").alias("text"))


def train(labelled: DataFrame) -> tuple[np.ndarray, float, float]:
    """The model: weights and naive Bayes factors of the n-grams, and slope and shift of the curve."""
    described = labelled.mapInArrow(_describe, "hash long, good boolean, grams array<int>")
    ordered = described.repartitionByRange(1, "hash").sortWithinPartitions("hash")
    fitted = ordered.mapInArrow(_fit, "weights binary, ratio binary, slope double, shift double").first()
    if fitted is None:
        return np.zeros((2, N_FEATURES + 1)), 0.0, 0.0
    return np.stack([np.frombuffer(fitted[name], np.float32) for name in ("weights", "ratio")]), fitted["slope"], fitted["shift"]


def score(docs: DataFrame, model: tuple[np.ndarray, float, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row: the probability that the text is good."""
    weights, slope, shift = model

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, -1):
            margins = margin(weights, *ngrams(block.column(-1)), block.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(rate, StructType([rows.schema["doc_id"], *StructType.fromDDL("score double").fields]))
