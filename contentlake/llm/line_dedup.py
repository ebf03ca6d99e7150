"""Drop lines that many documents repeat, keeping them in one document.

A line's key is the line without blanks at its ends and with A-Z lower-cased. Keys of at least
``min_chars`` code points that at least ``min_docs`` documents hold are repeated: only the
document with the largest id keeps its lines with that key.

The keys are hashed to 128 bits, range-partitioned, and sorted by document and position inside
each range, so one pass sees every key's documents in order and picks out the first line each
document holds. Ranges are cut by (key, slice of documents), so a line that a third of the
corpus shares is spread over many tasks. The result is no text but one run-length compressed
bitmap per document, which ``apply_keep_bitmaps`` turns into text.

Defined cases: a null text is one empty line; an empty table gives an empty result; rows that
repeat an id and its text count as one document and lose the same lines; a null id counts as the
smallest one; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlake.llm.text import BLANKS, ascii_lower
from contentlake.session import materialize


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    min_chars: int = 20, min_docs: int = 3, slices: int = 256,
) -> DataFrame:
    """One row (doc_id, text_hash, keep_runs) for each document that loses lines.

    ``keep_runs`` is the bitmap of kept lines as lengths of alternating runs: kept, dropped,
    kept, dropped and so on. Lines after the last run are kept, and so is every line of a document
    without a row.
    """
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    lines = (
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text_col).alias("text_hash"),
            F.posexplode(_lines(F.col(text_col))).alias("pos", "line"),
        )
        .withColumn("key", key)
        .where(F.char_length("key") >= min_chars)
        .select(
            F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit("second"), "key").alias("key_b"),
            F.pmod(F.hash("doc_id"), F.lit(slices)).alias("slice"), "doc_id", "text_hash", "pos",
        )
        .repartitionByRange("key_a", "key_b", "slice")
    )
    in_order = Window.partitionBy("key_a", "key_b", "slice").orderBy(F.desc_nulls_last("doc_id"), "pos")
    same_doc = F.lag("doc_id").over(in_order).eqNullSafe(F.col("doc_id"))
    streamed = materialize(
        lines.withColumn("first_in_doc", (F.row_number().over(in_order) == 1) | ~same_doc), "line-keys"
    )

    repeated = materialize(
        streamed.where("first_in_doc")
        .groupBy("key_a", "key_b")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs),
        "repeated-lines",  # a table of its own, so that Spark can split the join at a key of many rows
    )
    dropped = (
        streamed.join(repeated, ["key_a", "key_b"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("pos")).alias("at"))
    )
    return (
        dropped.withColumn("first", F.filter("at", lambda p, i: (i == 0) | (F.get("at", i - 1) != p - 1)))
        .withColumn("last", F.filter("at", lambda p, i: (i == F.size("at") - 1) | (F.get("at", i + 1) != p + 1)))
        .select("doc_id", "text_hash", F.flatten(F.transform("first", _run)).alias("keep_runs"))
    )


def _run(first, i):
    """Lengths of the kept run before dropped run ``i`` and of that run."""
    after_previous = F.coalesce(F.get("last", i - 1) + 1, F.lit(0))
    return F.array(first - after_previous, F.get("last", i) - first + 1)


def _lines(text):
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with only the kept lines in ``text_col``, plus ``n_lines`` and ``n_dropped``.

    Texts that lose nothing stay as they are, null included. Columns of ``docs`` named ``n_lines``
    or ``n_dropped`` are replaced.
    """
    marks = bitmaps.select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
        F.flatten(F.transform("keep_runs", lambda n, i: F.array_repeat(i % 2 == 0, n))).alias("_keep"),
    )
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    kept = F.filter(_lines(F.col(text_col)), lambda line, i: F.coalesce(F.get("_keep", i), F.lit(True)))
    return (
        docs.join(marks, same, "left")
        .withColumn("n_lines", F.size(_lines(F.col(text_col))).cast("long"))
        .withColumn("n_dropped", F.size(F.filter("_keep", lambda keep: ~keep)).cast("long"))
        .withColumn("n_dropped", F.when(F.col("_keep").isNull(), 0).otherwise(F.col("n_dropped")))
        .withColumn(text_col, F.when(F.col("_keep").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .drop("_id", "_hash", "_keep")
    )
