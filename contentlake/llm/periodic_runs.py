"""Find stretches of text that repeat themselves with a period, and keep one period of each.

A run is a stretch of consecutive words in which words one period apart are equal, that no
neighbouring word extends, and that holds ``MIN_PERIODS`` periods and ``MIN_LENGTH`` words or more. Its
period is the smallest that fits. All runs of a text are found, however long the period, in about
n log n steps. The texts of a block are searched together:

* Periods up to ``DIRECT`` are found by comparing the words with themselves, shifted.
* For longer ones, scale t (8, 16, 32 and so on) covers the periods from 1.5 t to 3 t. Positions are
  selected by the hashes of the t words that follow: one is selected if its hash, or that of the
  position t further on, is the least between the two. Since only the next 2 t words decide, equal
  passages have equal selected positions. They form a string synchronising set.
* Two near selected positions followed by the same 2 t words propose their distance as a period, and
  the stretch is extended from there as far as it goes.
* Inside highly periodic regions (with a period of t / 3 at most) most hashes would be tied, so nothing is
  selected there. Such regions are the runs that smaller scales have found.

Hashes only propose: every run is compared word by word before it counts.

Defined cases: words end at the six ASCII blanks; null, empty and short texts have no runs; repeated
rows are searched by themselves; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contentlake.llm.batches import text_blocks
from contentlake.llm.word_codes import coded_words

MIN_LENGTH, MIN_PERIODS = 24, 3
DIRECT = 12

_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_NEVER = np.uint64(2**64 - 1)


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(29)


class _Hashed:
    """Words with the sums that give the hash of any stretch of them at once."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.powers = np.cumprod(np.full(len(words) + 1, _BASE))
        terms = _scramble(words.astype(np.uint64) + _BASE) * self.powers[:-1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the stretches of ``length`` words at ``starts``."""
        return _scramble((self.sums[starts + length] - self.sums[starts]) * self.powers[len(self.words) - starts])

    def same(self, starts: np.ndarray, periods: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether stretches equal those one period later, by hash."""
        here = (self.sums[starts + lengths] - self.sums[starts]) * self.powers[periods - 1]
        there = self.sums[starts + periods + lengths] - self.sums[starts + periods]
        return here == there


def _shifted(words: np.ndarray, period: int) -> np.ndarray:
    """(start, end, period) of the stretches of ``MIN_PERIODS`` periods or more, by direct comparison."""
    equal = np.concatenate([[False], words[:-period] == words[period:], [False]])
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    starts, ends = edges[::2], edges[1::2] + period
    found = np.stack([starts, ends, np.full(len(starts), period)], axis=1)
    return found[ends - starts >= MIN_PERIODS * period]


def _reach(fits, limits: np.ndarray) -> np.ndarray:
    """The largest lengths up to ``limits`` that fit, given that shorter ones fit as well."""
    low, high = np.zeros_like(limits), limits.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = fits(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def _stretches(hashed: _Hashed, at: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """(start, end, period) of the longest stretches around the proposed positions."""
    words = hashed.words
    after = _reach(lambda n: hashed.same(at, periods, n), len(words) - at - periods)
    before = _reach(lambda n: hashed.same(at - n, periods, n), at)
    found = np.unique(np.stack([at - before, at + periods + after, periods], axis=1), axis=0)
    found = found[found[:, 1] - found[:, 0] >= MIN_PERIODS * found[:, 2]]
    sound = [np.array_equal(words[start : end - period], words[start + period : end]) for start, end, period in found]
    if all(sound):
        return found
    return np.concatenate([_shifted(words, period) for period in np.unique(found[:, 2])])  # a hash collision


def _selected(hashed: _Hashed, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions of the synchronising set; ``periodic`` marks those in highly periodic regions."""
    hashes = hashed.at(np.arange(len(hashed.words) - scale + 1), scale)
    hashes[periodic[: len(hashes)]] = _NEVER
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], hashes[scale:])
    chosen = ((hashes[: len(least)] == least) | (hashes[scale:] == least)) & (least != _NEVER)
    return np.flatnonzero(chosen)


def _proposals(hashed: _Hashed, scale: int, periodic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from 1.5 to 3 times the scale at which the next words recur."""
    at = _selected(hashed, scale, periodic)
    context = hashed.at(at, 2 * scale)
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    first, lag, found = np.arange(len(at)), 1, [np.zeros((0, 2), np.int64)]
    while len(first):  # equal contexts lie over a third of the scale apart, so this ends after nine steps
        first = first[first + lag < len(at)]
        distance = at[first + lag] - at[first]
        near = (context[first] == context[first + lag]) & (distance <= 3 * scale)
        first, distance = first[near], distance[near]
        fitting = 2 * distance > 3 * scale
        found.append(np.stack([at[first[fitting]], distance[fitting]], axis=1))
        lag += 1
    return tuple(np.concatenate(found).T)


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs in texts of ``counts`` words each, by start and then period.

    ``words`` holds their codes one after the other; starts and ends are positions in it.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) + text  # a mark that equals nothing else follows every text
    marked = -1 - np.arange(len(words) + len(counts))
    marked[place] = words
    longest = np.repeat(counts, counts + 1)
    origin = np.arange(len(marked))

    found = [np.zeros((0, 3), np.int64)] + [_shifted(marked, period) for period in range(1, min(DIRECT, len(marked) - 1) + 1)]
    scale = DIRECT * 2 // 3
    while True:
        kept = 2 * longest >= 3 * MIN_PERIODS * scale  # texts that can hold a run of this scale
        marked, longest, origin = marked[kept], longest[kept], origin[kept]
        if not len(marked):
            break
        known = np.concatenate(found)
        known = known[(3 * known[:, 2] <= scale) & (known[:, 1] - known[:, 0] >= scale)]
        starts = np.searchsorted(origin, known[:, 0])
        inside = starts < len(origin)
        inside[inside] = origin[starts[inside]] == known[inside, 0]
        starts, lengths = starts[inside], (known[:, 1] - known[:, 0])[inside]
        steps = np.zeros(len(marked) + 1, np.int64)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + lengths - scale + 1, -1)
        hashed = _Hashed(marked)
        new = _stretches(hashed, *_proposals(hashed, scale, np.cumsum(steps) > 0))
        found.append(np.column_stack([origin[new[:, 0]], origin[new[:, 1] - 1] + 1, new[:, 2]]))
        scale *= 2

    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(MIN_LENGTH, MIN_PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)  # of the periods of one stretch
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    shift = np.repeat(np.arange(len(counts)), counts + 1)[runs[:, 0]]
    runs = runs - np.stack([shift, shift, np.zeros_like(shift)], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row its runs, the strongest of them, and the text without repeated periods."""
    for block in text_blocks(batches, -1):
        words, counts, spelled = coded_words(block.column(-1))
        ends = np.cumsum(counts)
        runs = find_runs(words, counts)
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 1], -1)
        kept = np.cumsum(steps[:-1]) == 0
        owner = np.searchsorted(ends, runs[:, 0], side="right")
        own: list[list[dict[str, int]]] = [[] for _ in counts]
        for row, (start, end, period) in zip(owner.tolist(), runs.tolist()):
            first = int(ends[row] - counts[row])
            own[row].append({"start": start - first, "length": end - start, "period": period})
        strongest = [
            min(found, key=lambda run: (-Fraction(run["length"], run["period"]), run["start"], run["period"]), default=None) for found in own
        ]
        texts = [
            b" ".join([spelled[code] for code in words[end - n : end][kept[end - n : end]].tolist()]).decode() for n, end in zip(counts.tolist(), ends.tolist())
        ]
        run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.array(counts), pa.array(own, pa.list_(run_type)), pa.array(strongest, run_type), pa.array(texts, pa.string())],
            ["doc_id", "n_words", "runs", "strongest", "collapsed"],
        )


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, strongest, collapsed) for every row.

    ``runs`` lists start, length and period in words, by start and then period. ``strongest`` is the run
    with the most periods (of equals, the first), or null. ``collapsed`` holds the words, joined by
    spaces, without those that a run repeats after its first period.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    run = "struct<start:long,length:long,period:long>"
    found = StructType.fromDDL(f"n_words long, runs array<{run}>, strongest {run}, collapsed string")
    return rows.mapInArrow(_search, StructType([rows.schema["doc_id"], *found.fields]))
