"""Find the passages of benchmark items inside documents.

An item occurs where ``window`` consecutive words of it stand in a document; an item with fewer
words must occur whole. Words are runs of ASCII letters and digits and of non-ASCII characters, with
A-Z lower-cased.

Documents and items are winnowed: their k-grams of words are hashed, and the smallest hash in every
run of w consecutive k-grams is kept. With k + w - 1 words equal to the shared length that counts,
two texts that share such a span also share a kept hash, so the join of documents and items on it
misses nothing. For the pairs it finds, the kept k-grams that match are extended word by word in both
directions, and only spans of full length count.

The items' hashes are broadcast up to ``MAX_BROADCAST_HASHES`` rows and joined by hash beyond.

Defined cases: null texts and texts without words contain nothing and occur nowhere; repeated
documents are judged alike; repeated items count once; an empty table of items leaves all documents
clean; an empty table of documents gives an empty result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.session import materialize

MAX_BROADCAST_HASHES = 500_000

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Lower-cases A-Z and blanks every byte outside words.
_TO_WORDS = bytes(_LOWER[b] if _LOWER[b] in _WORD_BYTES else 0x20 for b in range(256))


def word_list(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


def kgrams(tokens: list[bytes], span: int) -> np.ndarray:
    """Hashes of the k-grams that winnowing uses to find shared spans of ``span`` words."""
    k = (span + 1) // 2
    if len(tokens) < span:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(crc32, tokens), np.uint64, len(tokens)) + np.uint64(span)
    total = np.zeros(len(tokens) - k + 1, np.uint64)
    for i in range(k):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(total)]
        total ^= total >> np.uint64(29)
    return total * np.uint64(0xBF58476D1CE4E5B9)


def winnow(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest hash in every run of w k-grams, the first of equals."""
    run = span - (span + 1) // 2 + 1
    if len(hashes) < run:
        return np.empty(0, np.int64)
    return np.unique(np.lib.stride_tricks.sliding_window_view(hashes, run).argmin(1) + np.arange(len(hashes) - run + 1))


def _kept_hashes(spans: list[int]):
    """A function giving a text's distinct kept hashes for each shared length in ``spans``."""

    @F.pandas_udf("array<long>")
    def of(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> np.ndarray:
            tokens, kept = word_list(text), []
            for span in spans:
                hashes = kgrams(tokens, span)
                kept.append(hashes[winnow(hashes, span)])
            return np.unique(np.concatenate(kept)).view(np.int64)

        return texts.map(one, na_action=None)

    return of


def _count_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: len(word_list(text)), na_action=None)


def find_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, spans, item_ids) for every document.

    ``spans`` are the word ranges that items cover, as structs (start, end) with the end exclusive.
    """
    known = materialize(
        items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text")).distinct()
        .withColumn("span", F.least(F.pandas_udf(_count_words, "int")("item_text"), F.lit(window))).where("span > 0")
        .withColumn("item", F.xxhash64("item_id", "item_text")),
        "items",
    )
    spans = sorted(row.span for row in known.select("span").distinct().collect())  # at most ``window`` values
    hashed = [known.where(F.col("span") == span).select("item", F.explode(_kept_hashes([span])("item_text")).alias("hash")) for span in spans]
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    found = keyed.select("doc_id", "text_hash", F.lit(None).cast("array<struct<item_id:string,item_text:string>>").alias("items")).limit(0)
    if hashed:
        index = hashed[0]
        for more in hashed[1:]:
            index = index.unionByName(more)
        index = materialize(index, "item-hashes")
        if index.count() <= MAX_BROADCAST_HASHES:
            index = F.broadcast(index)
        found = (
            keyed.select("doc_id", "text_hash", F.explode(_kept_hashes(spans)("text")).alias("hash"))
            .join(index, "hash").select("doc_id", "text_hash", "item").distinct()
            .join(known, "item").groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("item_id", "item_text")).alias("items"))
        )
    found = found.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    checked = keyed.join(found, same, "left").select("doc_id", "text_hash", "items", _extend(window)("text", "items.item_text").alias("hit"))
    hit_ids = F.filter("items.item_id", lambda _, i: F.array_contains("hit.items", i))
    return checked.select(
        "doc_id", "text_hash", "hit.n_words", "hit.n_hit", F.arrays_zip("hit.start", "hit.end").alias("spans"),
        F.coalesce(F.array_distinct(hit_ids), F.array()).alias("item_ids"),
    )


def _extend(window: int):
    """A function finding the spans of a text that its candidate items cover."""

    @F.pandas_udf("n_words long, n_hit long, start array<int>, end array<int>, items array<int>")
    def of(texts: pd.Series, candidates: pd.Series) -> pd.DataFrame:
        rows = []
        for text, items in zip(texts, candidates):
            tokens = word_list(text)
            hit, matched = covered(tokens, [word_list(item) for item in items] if items is not None else [], window)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))) if matched else np.empty(0, np.int64)
            rows.append((len(tokens), int(hit.sum()) if matched else 0, edges[::2], edges[1::2], matched))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "start", "end", "items"])

    return of


def covered(tokens: list[bytes], items: list[list[bytes]], window: int = 10) -> tuple[np.ndarray, list[int]]:
    """Which words of a text lie in a shared span, and the positions of the items that share one."""
    hit, matched = np.zeros(len(tokens), np.int8), []
    if not items:
        return hit, matched
    codes: dict[bytes, int] = {}
    for item in items:
        for word in item:
            codes.setdefault(word, len(codes))
    text = np.fromiter((codes.get(word, -1) for word in tokens), np.int64, len(tokens))
    kept = {}
    for number, item in enumerate(items):
        span = min(window, len(item))
        if span not in kept:
            hashes = kgrams(tokens, span)
            at = winnow(hashes, span)
            kept[span] = hashes[at], at
        own = kgrams(item, span)
        pattern = np.fromiter((codes[word] for word in item), np.int64, len(item))
        shifts = [np.unique(kept[span][1][kept[span][0] == own[q]] - q) for q in winnow(own, span)]
        found = False
        for shift in np.unique(np.concatenate(shifts)):
            low, high = max(0, shift), min(len(text), shift + len(pattern))
            equal = text[low:high] == pattern[low - shift : high - shift]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], equal.view(np.int8), [0]])))
            for start, end in zip(edges[::2], edges[1::2]):
                if end - start >= span:
                    hit[low + start : low + end] = 1
                    found = True
        if found:
            matched.append(number)
    return hit, matched
