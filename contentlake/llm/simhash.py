"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint has a bit set where over half of its word shingles' 64-bit hashes have
it. Two fingerprints within ``radius`` bits are linked, and linked documents form a component.

Equal fingerprints are merged first. The 64 bits are then cut into ``radius + 2`` blocks: two
linked fingerprints agree in at least two of them, so comparing those that share any two blocks
misses no link. Such buckets are split into parts of bounded size, and every pair of parts is
compared by itself, so that a bucket that holds a third of the corpus is spread over many tasks.

The comparison is bit-sliced. One machine word holds the same bit of 64 fingerprints, a query is
compared with all 64 at once, carry-save adders keep their distances as vertical counters, and a
block of 64 is abandoned once all its distances exceed the radius.

Defined cases: a document without words has fingerprint zero and is linked like any other; shorter
documents than a shingle count as one shingle; repeated rows share a fingerprint; a null id counts
as no id, so that such a document takes its group's smallest id; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from contentlake.llm.graph import components
from contentlake.session import materialize

#: Fingerprints of one part of a bucket, of one tile of small buckets, and queries compared at once.
PART, TILE, QUERIES = 4096, 1024, 256
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of one text; A-Z count as a-z."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(token) + 1 for token in tokens))
    starts, ends = [0, *ends[:-1]], ends[shingle - 1 :] or ends[-1:]
    hashes = np.fromiter((xxh64_intdigest(joined[a : b - 1], seed) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are stored as a signed BIGINT."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(text, shingle) for text in texts), np.uint64, len(texts)).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of(text_col).alias("fingerprint"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row; the component is named by its smallest id."""
    marked = materialize(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(links(marked.select("fingerprint").distinct(), radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.select("fingerprint", "root").join(named, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    Within a compared set only enough links to connect it are returned, not every pair.
    """
    if not 0 <= radius <= 7:
        raise ValueError("the counters hold distances up to 7")
    bounds = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = distinct.select(
        "fingerprint",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)])).alias("bucket"),
    )
    shared = keyed.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / PART).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64("bucket", F.least(part, other), F.greatest(part, other)))
    compared = keyed.join(shared, "bucket").select("fingerprint", F.explode(pairs).alias("bucket"))
    return compared.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda batches: _linked(batches, radius), "a long, b long").distinct()


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of rows (fingerprint, bucket) that arrive in bucket order."""
    prints, buckets = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        buckets = np.concatenate([buckets, batch.column("bucket").to_numpy()])
        whole = np.searchsorted(buckets, buckets[-1]) if len(buckets) else 0
        yield from _tiles(prints[:whole], buckets[:whole], radius)
        prints, buckets = prints[whole:], buckets[whole:]
    yield from _tiles(prints, buckets, radius)


def _tiles(prints: np.ndarray, buckets: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
    """Compares whole buckets, several small ones at a time: links across buckets are true as well."""
    ends = np.flatnonzero(np.append(buckets[1:] != buckets[:-1], True)) + 1 if len(buckets) else []
    start = 0
    while start < len(prints):
        fit = np.searchsorted(ends, start + TILE, "right") - 1
        end = ends[fit] if fit >= 0 and ends[fit] > start else ends[fit + 1]
        tile = np.unique(prints[start:end])
        label = groups(tile.view(np.uint64), radius)
        moved = label != np.arange(len(tile))
        yield pa.RecordBatch.from_arrays([pa.array(tile[moved]), pa.array(tile[label[moved]])], ["a", "b"])
        start = end


def groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of the first one it is connected to."""
    label = np.arange(len(prints))
    planes = _planes(prints)
    for start in range(0, len(prints), QUERIES):
        near = _within(prints[start : start + QUERIES], planes, radius)
        query, lane = np.nonzero(near[:, : len(prints)])
        label = _merge(label, query + start, lane)
    return label


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: word ``w`` of plane ``b`` holds bit ``b`` of fingerprints ``64 w`` to ``64 w + 63``."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded[:, None].view(np.uint8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def _within(queries: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """A boolean matrix: which fingerprints of ``planes`` lie within ``radius`` bits of each query."""
    n_words = planes.shape[1]
    asked = np.where((queries[None, :] >> np.arange(64, dtype=np.uint64)[:, None]) & np.uint64(1), _ALL, np.uint64(0))
    query, word = np.divmod(np.arange(len(queries) * n_words), n_words)
    ones, twos, fours, over = (np.zeros(len(query), np.uint64) for _ in range(4))
    for bit in range(0, 64, 4):
        differ = [planes[b][word] ^ asked[b][query] for b in range(bit, bit + 4)]
        ones, carry_a = _add(ones, differ[0], differ[1])
        ones, carry_b = _add(ones, differ[2], differ[3])
        twos, carry = _add(twos, carry_a, carry_b)
        over |= fours & carry
        fours ^= carry
        if bit % 8 == 4 and bit >= 20:
            alive = (over | _exceeds(ones, twos, fours, radius)) != _ALL
            if alive.sum() < 0.7 * len(alive):
                query, word, ones, twos, fours, over = (x[alive] for x in (query, word, ones, twos, fours, over))
    near = np.zeros((len(queries), n_words), np.uint64)
    near[query, word] = ~(over | _exceeds(ones, twos, fours, radius))
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")


def _add(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry-save adder: the sum bits and the carry bits of three words."""
    half = a ^ b
    return half ^ c, (a & b) | (half & c)


def _exceeds(ones: np.ndarray, twos: np.ndarray, fours: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose three-bit counter is larger than ``radius``."""
    larger, equal = np.zeros_like(ones), np.full_like(ones, _ALL)
    for plane, weight in ((fours, 4), (twos, 2), (ones, 1)):
        if radius & weight:
            equal &= plane
        else:
            larger |= equal & plane
            equal &= ~plane
    return larger


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining ``a[i]`` with ``b[i]``; a label is the first position of its group."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (label[label] != label).any():
            label = label[label]
