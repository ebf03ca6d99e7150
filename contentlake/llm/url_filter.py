"""Allow or block URLs by many pattern rules, running few regular expressions per URL.

A rule is a regular expression over ``host + path`` together with the literal tokens (runs of
ASCII letters and digits) that every URL it fits must contain. Each rule is indexed under the one
of its tokens that the fewest URLs hold. A URL's tokens then fetch its candidate rules by a join,
and only those expressions run. Site rules (host and path prefix) go before word rules; among
site rules the longest wins, among word rules the longest word.

Distinct URLs are judged once. A rule table of any size works: its index is broadcast up to
``MAX_BROADCAST_RULES`` rows and joined by token beyond.

Defined cases: a null URL, or one without ``://``, has an empty host and path and fits only rules
that fit an empty text; a URL that no rule fits is allowed; repeated URLs are judged alike; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlake.llm.text import ascii_lower
from contentlake.session import materialize

MAX_BROADCAST_RULES = 50_000

_HOST_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """``tokens``: lower-case literals that every URL the pattern fits must contain."""

    name: str
    verdict: str
    is_site: bool
    pattern: str
    tokens: tuple[str, ...]


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """Fits a host and its subdomains where the URL's path starts with ``path``."""
    whole = re.sub(r"[0-9A-Za-z]+\Z", "", path)  # a prefix can end inside a token
    tokens = re.findall(r"[0-9a-z]+", f"{host} {whole}".lower())
    return Rule(host + path, verdict, True, rf"^([^/]*\.)?\Q{host}{path}\E", tuple(tokens))


def word_rule(word: str, verdict: str) -> Rule:
    """Fits hosts that hold ``word`` between dots, hyphens or the host's ends."""
    return Rule(word, verdict, False, rf"^([^/]*[.-])?\Q{word}\E([.-]|/|$)", (word,))


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """The rules as a table; build the same columns from a file for long lists."""
    rows = [
        F.struct(
            F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.is_site).alias("is_site"),
            F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.tokens)).cast("array<string>").alias("tokens"),
        )
        for r in rules
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path; both empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, _HOST_PATH, 1)), F.regexp_extract(text, _HOST_PATH, 2)


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """One row (url, rule, verdict, is_site) for each distinct URL that a rule fits."""
    distinct = urls.select(F.col(url_col).alias("url")).where("url is not null").distinct()
    by_token = materialize(distinct.select("url", F.explode(_tokens(_target(F.col("url")))).alias("token")), "url-tokens")
    index = materialize(_index(rules, by_token), "url-rules")
    if index.count() <= MAX_BROADCAST_RULES:
        index = F.broadcast(index)
    best = F.max_by(F.struct("name", "verdict", "is_site"), F.struct("is_site", F.char_length("name"), "name"))
    return (
        by_token.join(index, "token")
        .where(F.regexp_like(_target(F.col("url")), F.col("pattern")))
        .groupBy("url").agg(best.alias("best"))
        .select("url", F.col("best.name").alias("rule"), "best.verdict", "best.is_site")
    )


def _target(url: Column) -> Column:
    """The text that patterns are matched against."""
    return F.concat(*host_and_path(url))


def _tokens(target: Column) -> Column:
    """Lower-case tokens of a URL, and the empty one that fetches rules without a literal."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(ascii_lower(target), "[^0-9a-z]+")))


def _index(rules: DataFrame, by_token: DataFrame) -> DataFrame:
    """Each rule under the one of its tokens that the fewest URLs hold."""
    by_literal = rules.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    n_urls = by_token.join(by_literal.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    return (
        by_literal.join(n_urls, "token", "left")
        .groupBy("name", "verdict", "is_site", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    )
