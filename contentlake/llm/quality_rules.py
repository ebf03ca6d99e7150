"""Reject low-quality documents by rules whose cutoffs carry a proven limit on false rejections.

Every document gets a few measures. Two fixed checks come first: too few words, or too much text
that repeats word for word. For what passes them, each rule rejects documents whose measure
exceeds a cutoff, and the cutoffs come from labelled documents that no rule was fitted to:

* Per stratum (a language, say) and rule, ``choose_cutoffs`` counts the good documents that each
  cutoff would reject, and takes the exact binomial bound on the true share.
* A cutoff is safe if that share is at most ``max_false_rejection`` divided by the number of
  rules, so that all rules together keep the limit in every stratum.
* With probability ``confidence`` all strata keep it at once: the error budget is split over
  strata and rules. Cutoffs of one rule are tested from the most lenient on, which stops at the
  first unsafe one and needs no further correction.
* Of the safe cutoffs, the one with the largest surplus of junk over good documents among those
  it rejects is used; of equals, the most lenient. One that rejects no surplus is not used.

A stratum with too few labels to prove anything rejects nothing beyond the fixed checks.

Defined cases: a null text has no words and fails; a null stratum is a stratum of its own; an empty
table gives an empty result; without labels only the fixed checks reject; repeated rows are judged
alike; a document labelled both good and bad counts as bad; null labels are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.llm.text import BLANKS, bind, words

#: Per rule, the measure it limits and its possible cutoffs from lenient to strict.
RULES = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "stuttered_words": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeated_lines": (0.8, 0.6, 0.5, 0.4, 0.3, 0.2),
}
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures``: the counts, the fixed checks' verdict, and the rules' ratios."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_words, n_lines = F.size("_words"), F.size("_lines")
    stutters = F.size(F.filter("_words", lambda word, i: (i > 0) & (word == F.get("_words", i - 1))))
    fixed = (n_words < MIN_WORDS) | (100 * F.col("_repeats") > MAX_REPEAT_PERCENT * n_words)
    duplicates = n_lines - F.size(F.array_distinct("_lines"))
    symbols = F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))
    return (
        docs.withColumn("_words", words(F.col(text_col)))
        .withColumn("_lines", F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
        .withColumn("_repeats", _repeated_words(F.col("_words")))
        .withColumn("_symbols", symbols)
        .withColumn("_duplicates", duplicates)
        .withColumn(
            "measures",
            F.struct(
                n_words.cast("long").alias("n_words"),
                F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                F.col("_symbols").cast("long").alias("n_symbols"),
                F.col("_duplicates").cast("long").alias("n_dup_lines"),
                F.col("_repeats").cast("long").alias("n_repeat_words"),
                fixed.alias("base_failed"),
                (F.col("_symbols") / F.greatest(n_words, F.lit(1))).alias("symbols_per_word"),
                (stutters / F.greatest(n_words, F.lit(1))).alias("stuttered_words"),
                (F.col("_duplicates") / F.greatest(n_lines, F.lit(1))).alias("repeated_lines"),
            ),
        )
        .drop("_words", "_lines", "_repeats", "_symbols", "_duplicates")
    )


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more in the text."""
    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    windows = bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, F.lit(WINDOW)))
    ))

    def covered(starts: Column) -> Column:
        """Words that windows at these ascending positions cover together."""
        widths = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def repeated_starts(pairs: Column) -> Column:
        """Positions of windows equal to a neighbour in hash order."""
        def same(pair: Column, neighbour: Column) -> Column:
            return F.get(pairs, neighbour)["h"].eqNullSafe(pair["h"])

        repeated = F.filter(pairs, lambda pair, i: same(pair, i - 1) | same(pair, i + 1))
        return F.sort_array(F.transform(repeated, lambda pair: pair["i"]))

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda value, i: F.struct(value.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bind(bind(pairs, repeated_starts), covered))

    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(bind(windows, count))


def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum_col: str = "lang",
    label_col: str = "quality", max_false_rejection: float = 0.05, confidence: float = 0.95,
) -> DataFrame:
    """One row per stratum with a column per rule: its cutoff, or null where none is proven safe.

    ``labels`` holds 1 for good and 0 for bad documents.
    """
    verdicts = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).alias("_good"))
    passed = measured.where(~F.col("measures.base_failed")).select(F.col(id_col).alias("_id"), F.col(stratum_col).alias("stratum"), "measures")
    labelled = passed.join(verdicts, "_id").drop("_id")

    def hits(rule: str, cutoff: float, label: int) -> Column:
        return F.count_if((F.col("_good") == label) & (F.col(f"measures.{rule}") > cutoff))

    counts = labelled.groupBy("stratum").agg(
        F.count_if(F.col("_good") == 1).alias("n_good"),
        *[
            F.array(*[F.struct(F.lit(c).alias("cutoff"), hits(rule, c, 1).alias("good"), hits(rule, c, 0).alias("junk")) for c in cutoffs]).alias(rule)
            for rule, cutoffs in RULES.items()
        ],
    )
    n_strata = max(1, passed.select("stratum").distinct().count())
    share, risk = max_false_rejection / len(RULES), (1 - confidence) / (n_strata * len(RULES))

    def best(rule: str) -> Column:
        useful = F.filter(rule, lambda x: x["junk"] > x["good"])
        safe = F.filter(useful, lambda x: at_most(x["good"], F.col("n_good"), share, risk))
        return F.array_max(F.transform(safe, lambda x: F.struct(x["junk"] - x["good"], x["cutoff"])))["cutoff"].alias(rule)

    return counts.select("stratum", *[best(rule) for rule in RULES])


def at_most(failures: Column, trials: Column, share: float, risk: float) -> Column:
    """Whether the true failure share is at most ``share``, but for a chance of ``risk``.

    This holds if ``failures`` or fewer would turn up with probability ``risk`` at most were the
    share that high: the exact binomial tail, summed in logarithms.
    """
    odds = math.log(share / (1 - share))
    none = trials * math.log(1 - share)

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((trials - i + 1) / i) + odds
        larger, gap = F.greatest(acc["total"], term), F.abs(acc["total"] - term)
        return F.struct(term.alias("term"), (larger + F.log1p(F.exp(-gap))).alias("total"))

    steps = F.when(failures > 0, F.sequence(F.lit(1).cast("long"), failures)).otherwise(F.array().cast("array<bigint>"))
    tail = F.aggregate(steps, F.struct(none.alias("term"), none.alias("total")), add, lambda acc: acc["total"])
    return F.when(failures >= trials * share, False).otherwise(tail <= math.log(risk))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """``measured`` with a boolean ``kept``: false where a fixed check or a rule rejects."""
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*RULES).alias("_limits"))
    exceeded = F.lit(False)
    for rule in RULES:
        exceeded = exceeded | F.coalesce(F.col(f"measures.{rule}") > F.col(f"_limits.{rule}"), F.lit(False))
    return (
        measured.join(limits, F.col(stratum_col).eqNullSafe(F.col("_stratum")), "left")
        .withColumn("kept", ~(F.col("measures.base_failed") | exceeded))
        .drop("_stratum", "_limits")
    )
