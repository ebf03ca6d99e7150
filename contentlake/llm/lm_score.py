"""Score documents by how expected their words are, given the rest of the corpus.

The model is a stupid-backoff language model over words. Every word is scored by its share among what
follows the same word in the corpus; where other documents hold the pair too rarely, it is scored by
its share of all words, at a fixed price. Higher means more like the corpus; text in a rare language,
random strings, markup and real words in senseless order score low.

Words and pairs are counted under 64-bit keys: 32 bits of hash for a word, those of both words for a
pair. Each task sums its own counts before they are shuffled. A score is the backed-off score of all
words plus a correction for each pair that is common enough, so keys that are too rare to matter leave
the table. Keys with a fixed share of all words (``COMMON_ONE_IN``) are looked up where the text is
read, so that they don't gather in a task; a share bounds their number, and the part of the text that
they make up is the same for a corpus of any size. The others are joined by hash; a bitmap of them
holds back most of the keys that the table lacks.

Defined cases: words are lower-cased and end at ASCII blanks; Chinese and Japanese characters are
words of their own; null and empty texts have no words, a total of zero and no mean; repeated rows are
scored by themselves and all counted; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contentlake.llm.batches import text_blocks
from contentlake.session import materialize

#: A key is common if one word in so many has it. No corpus has more than that many common words, or pairs.
COMMON_ONE_IN = 1_000_000
#: The price of the shorter context, and how often other documents must hold a pair.
BACKOFF, MIN_COUNT = 0.4, 1

#: Keys that no word has: the number of all words, the start of a text, and rows without a key.
_ALL, _START, _NONE = 0, 1, 2
_HELD_KEYS = 6_000_000
_BITMAP_BITS = 28
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def words_and_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: the number of its text, its key, and the key of the pair that it ends."""
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer("\n".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    blank = (codes == 32) | (codes >= 9) & (codes <= 13)
    alone = (codes >= 0x2E80) & (codes < 0xA4D0) | (codes >= 0x20000)
    starts = ~blank
    starts[1:] &= (blank | alone)[:-1] | alone[1:]
    at = np.flatnonzero(starts)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    first = (np.cumsum(~blank) - 1)[at]
    codes = codes[~blank].astype(np.uint64)
    lengths = np.diff(first, append=len(codes))
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    hashes = np.add.reduceat(codes * powers[np.arange(len(codes)) - np.repeat(first, lengths)], first)
    hashes = (hashes ^ hashes >> np.uint64(32)) * _MIX
    words = np.maximum(hashes >> np.uint64(32), np.uint64(_NONE + 1))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in lowered]), at, side="right")
    before = np.roll(words, 1)
    before[np.diff(text, prepend=-1) > 0] = _START
    return text, words.view(np.int64), (before << np.uint64(32) | words).view(np.int64)


def _count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, n) over as many texts as fit in memory: a first sum before the shuffle."""
    held, n_words, n_texts = [], 0, 0

    def summed() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.append(keys, [_ALL, _START])), pa.array(np.append(n, [n_words, n_texts]))], ["gram", "n"])

    for block in text_blocks(batches, 0):
        text, words, pairs = words_and_pairs(block.column(0).to_pylist())
        held += [words, pairs]
        n_words, n_texts = n_words + len(words), n_texts + len(np.unique(text))
        if sum(map(len, held)) >= _HELD_KEYS:
            yield summed()
            held, n_words, n_texts = [], 0, 0
    if held:
        yield summed()


def gram_table(docs: DataFrame, text_col: str = "text", backoff: float = BACKOFF, min_count: int = MIN_COUNT) -> tuple[DataFrame, int]:
    """(gram, count, weight) for words and pairs that change a score, and the number of all words.

    A word has no count and weighs the logarithm of its own. A pair's weight and the logarithm of its
    count in other documents make up the difference to the backed-off score.
    """
    is_word = F.shiftrightunsigned("gram", 32) == 0
    counts = materialize(
        docs.select(text_col).mapInArrow(_count_all, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("count"))
        .where((F.col("count") > F.when(is_word, 1).otherwise(min_count)) | F.col("gram").isin(_ALL, _START)),
        "gram-counts",
    )
    total = (counts.where(F.col("gram") == _ALL).first() or (0, 0))[1] or 1
    words = counts.where(is_word & (F.col("gram") != _ALL))
    before, last = (words.select(F.col("gram").alias(name), F.log("count").alias(f"log_{name}")) for name in ("before", "last"))
    pairs = (
        counts.where(~is_word)
        .withColumns({"before": F.shiftrightunsigned("gram", 32), "last": F.col("gram").bitwiseAND(F.lit(0xFFFFFFFF))})
        .join(before, "before").join(last, "last")
        .select("gram", "count", (math.log(total / backoff) - F.col("log_before") - F.col("log_last")).alias("weight"))
    )
    alone = words.where(F.col("gram") != _START).select("gram", F.lit(None).cast("long").alias("count"), F.log("count").alias("weight"))
    return materialize(pairs.unionByName(alone), "gram-weights"), total


def _common(table: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """The keys that one word in ``COMMON_ONE_IN`` or more has, and the others."""
    is_common = F.coalesce("count", F.round(F.exp("weight"))) >= total / COMMON_ONE_IN
    return table.where(is_common), table.where(~is_common)


def _bitmap(grams: DataFrame) -> np.ndarray:
    """64 places to a number, with a bit for each place that a key falls on."""
    place = F.col("gram").bitwiseXOR(F.shiftrightunsigned("gram", 29)).bitwiseAND(F.lit((1 << _BITMAP_BITS) - 1))
    found = (
        grams.select(place.alias("place"))
        .select(F.shiftright("place", 6).alias("at"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
        .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    bitmap = np.zeros(1 << _BITMAP_BITS - 6, np.int64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bitmap


def _in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys ^ (keys.view(np.uint64) >> np.uint64(29)).view(np.int64)) & ((1 << _BITMAP_BITS) - 1)
    return bitmap[place >> 6] >> (place & 63) & 1 > 0


def score(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", backoff: float = BACKOFF, min_count: int = MIN_COUNT
) -> DataFrame:
    """(doc_id, n_words, log_score, mean_score) for every row, in natural logarithms."""
    table, total = gram_table(docs, text_col, backoff, min_count)
    common, others = _common(table, total)
    known = common.select("gram", F.coalesce("count", F.lit(0)).alias("count"), "weight").orderBy("gram").toArrow()
    grams, counts, weights = (known[name].to_numpy() for name in known.column_names)
    bitmap = _bitmap(others)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with what the common keys add up to, and a row for each other key of its text."""
        for block in text_blocks(batches, -1):
            text, words, pairs = words_and_pairs(block.column(-1).to_pylist())
            keys, rows = np.concatenate([words, pairs]), np.concatenate([text, text])
            order = np.argsort(keys, kind="stable")  # within a key, rows stay in order
            keys, rows = keys[order], rows[order]
            first = np.flatnonzero((np.diff(keys, prepend=_ALL) != 0) | (np.diff(rows, prepend=-1) != 0))
            n, keys, rows = np.diff(first, append=len(keys)), keys[first], rows[first]
            at = np.minimum(np.searchsorted(grams, keys), max(len(grams) - 1, 0))
            found = grams[at] == keys if len(grams) else np.zeros(len(keys), bool)
            count, weight = counts[at[found]], weights[at[found]]
            rest = count - n[found]  # a document's own text is no evidence for a pair
            added = np.where(count == 0, weight, np.where(rest >= min_count, np.log(np.maximum(rest, 1)) + weight, 0.0))
            sums = np.bincount(rows[found], n[found] * added, block.num_rows)
            n_words = np.bincount(text, minlength=block.num_rows)
            asked = ~found & _in_bitmap(bitmap, keys)
            n_asked, spread = int(asked.sum()), np.arange(block.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([block.column(0), pa.nulls(n_asked, block.column(0).type)]),
                    block.column(1).take(pa.array(np.concatenate([spread, rows[asked]]))),
                    pa.array(np.concatenate([_NONE << 32 | spread, keys[asked]])),
                    pa.array(np.concatenate([n_words, n[asked]])),
                    pa.array(np.concatenate([sums, np.zeros(n_asked)]), mask=np.arange(block.num_rows + n_asked) >= block.num_rows),
                ],
                ["doc_id", "_row", "gram", "n", "known"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("_row"), F.col(text_col).alias("_text"))
    schema = StructType([*rows.schema.fields[:-1], *StructType.fromDDL("gram long, n long, known double")])
    rest = F.col("count") - F.col("n")
    added = F.when(F.col("count").isNull(), F.col("weight")).when(rest >= min_count, F.log(rest) + F.col("weight"))
    is_row = F.col("known").isNotNull()
    summed = (
        rows.mapInArrow(look_up, schema).join(others, "gram", "left").groupBy("_row")
        .agg(
            F.max("doc_id").alias("doc_id"), F.sum(F.when(is_row, F.col("n"))).alias("n_words"),
            F.sum(F.coalesce("known", F.col("n") * added, F.lit(0.0))).alias("known"),
        )
    )
    log_score = F.col("known") + F.col("n_words") * math.log(backoff / total)
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return summed.select("doc_id", "n_words", log_score.alias("log_score")).withColumn("mean_score", mean)
