"""The text operators applied to whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm import (
    chat_format, decontaminate, html_extract, line_dedup, lm_score, periodic_runs, pii, quality_classifier, quality_rules,
    sentencepiece_codec, simhash, turn_repair, url_filter,
)
from contentlake.session import materialize

#: Site rules (host, path, verdict), and by category the host words that mark unwanted sites.
SITE_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
BLOCKED_WORDS = {
    "gambling": "bet bets betting bettor bookie bookies bookmaker bookmakers baccarat bingo blackjack casino casinos gamble "
    "gambler gambling jackpot jackpots lotto lottery poker roulette slots sportsbook sportsbooks wager wagers wagering",
    "adverts and tracking": "ad ads adserver adservers adservice advert adverts advertise advertisement advertisements advertiser "
    "advertisers advertising adtech affiliate affiliates banners beacon clickbank clicktrack doubleclick popunder popups retargeting "
    "telemetry track tracker trackers tracking",
    "adult": "adult adults camgirl camgirls camsex erotic erotica escort escorts fetish hentai hookup hookups milf nude nudes "
    "porn porno pornos pornography sex sexcam sexcams sexy stripper strippers webcamsex xxx",
    "pharmacy": "cialis drugstore levitra pharma pharmacies pharmacy pill pills steroids tramadol valium viagra xanax",
    "spam": "clickbait freebies getrich giveaway giveaways malware phishing scam scams spam spammer spammers spamming warez",
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Documents whose checksum has this remainder are held out of training; a score from here on predicts good quality.
HELD_OUT_OF, GOOD_SCORE = 5, 0.3


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to repeated lines: line counts and the digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    slim = line_dedup.apply_keep_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return slim.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL, with the site rule that decided it."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    rules = [url_filter.site_rule(*rule) for rule in SITE_RULES] + [
        url_filter.word_rule(word, "block") for words in BLOCKED_WORDS.values() for word in words.split()
    ]
    judged = url_filter.judge_urls(pages, url_filter.rule_table(spark, rules))
    host, path = url_filter.host_and_path(F.col("url"))
    return pages.join(judged, "url", "left").select(
        "page_id", host.alias("host"), path.alias("path"),
        F.when(F.col("is_site"), F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("is_site"), F.col("rule")).alias("word"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = materialize(quality_rules.measure(docs).drop("text"), "quality")
    cutoffs = quality_rules.choose_cutoffs(measured, _table(spark, tables_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return quality_rules.judge(measured, cutoffs).select("doc_id", *[f"measures.{c}" for c in counts], "kept")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items every document contains, and how many of its words they cover."""
    found = decontaminate.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        _digest(ids).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def code_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids and the text that they decode to, as digests.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names by default.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = sentencepiece_codec.encode_and_decode(_table(spark, tables_dir, "documents"), model_path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"), "n_corrected",
    )


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    texts = html_extract.extract(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and trained texts, read back from the formatted string."""
    read = chat_format.read_outputs(chat_format.format_conversations(turns))
    return read.select(
        "conv_id", "n_turns", _digest(F.col("turns")).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), _digest(F.col("loss")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts and digest of the strict formats, and all spans."""

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *map(count, pii.KINDS), _digest(listed("base")).alias("base_sha256"), listed("spans").alias("spans"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How expected every document's words are, given the rest of the corpus."""
    return lm_score.score(_table(spark, tables_dir, "documents"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learned from the labels that aren't held out."""

    def held_out(id_col: str = "doc_id") -> Column:
        return F.crc32(F.col(id_col).cast("string")) % HELD_OUT_OF == 0

    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    examples = quality_classifier.examples(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    model = quality_classifier.train(examples)
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the strongest one, and digests of all and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    length, period = F.col("strongest.length"), F.col("strongest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", length.alias("length"), period.alias("period"),
        ((1000 * length - (1000 * length) % period) / period).cast("long").alias("exponent_milli"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"), _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )


def repair_chats(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every conversation's faults, the edits that repair its structure, and a digest of the result."""
    lines = F.transform("repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"]))
    found = turn_repair.repair_conversations(turns, conversations)
    return found.select(
        "conv_id", "gaps", *turn_repair.FAULTS, "illegal", "cost", "audit", _digest(F.array_join(lines, "\n")).alias("repaired_sha256")
    )
