"""Turn a table of raw documents into token ids for training.

Five stages, each written as Parquet and read again by the next: documents of low quality go, lines
that many documents repeat go from all but one, one document of each group of near-duplicates stays,
documents with passages of benchmarks go, and the rest is encoded.

Stages take (spark, docs, tables_dir) and return a DataFrame; all but the last return the columns of
``docs``, whatever else it holds beside ``doc_id``, ``text``, ``lang`` and ``n_chars``. Empty tables
pass through, null texts fail the quality rules, and rows that repeat an id and its text stay once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm import decontaminate, line_dedup, quality_rules, sentencepiece_codec, simhash
from contentlake.session import materialize

MAX_BROADCAST_REJECTS = 500_000


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """``needed`` columns, and all others in a struct ``others``, so that no name can clash."""
    others = [c for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _unpacked(packed: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return packed.select(*[F.col(c if c in needed else f"others.`{c}`").alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    needed = ("doc_id", "text", "lang")
    measured = materialize(quality_rules.measure(_packed(docs, *needed)), "quality")
    cutoffs = quality_rules.choose_cutoffs(measured, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _unpacked(quality_rules.judge(measured, cutoffs).where("kept"), docs, *needed)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that a document of a larger id repeats."""
    needed = ("doc_id", "text", "n_chars")
    slim = line_dedup.apply_keep_bitmaps(_packed(docs, *needed), line_dedup.keep_bitmaps(docs))
    n_chars = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return _unpacked(slim.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)), docs, *needed)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near-duplicates, the document with the smallest id."""
    kept = simhash.near_duplicates(docs).select(F.col("component_id").alias("_kept")).distinct()
    packed = _packed(docs, "doc_id", "text")
    single = packed.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])
    return _unpacked(single, docs, "doc_id", "text")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    leaks = materialize(found.where("n_hit > 0").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "leaks")
    if leaks.count() <= MAX_BROADCAST_REJECTS:
        leaks = F.broadcast(leaks)
    leaked = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return _unpacked(_packed(docs, "doc_id", "text").join(leaks, leaked, "left_anti"), docs, "doc_id", "text")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return sentencepiece_codec.encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-dedup", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
