"""Answer a whole log of back-office searches at once.

Comparing every pattern with every name would take their product. Instead names are indexed by the runs of
one to three characters that they hold, and each pattern looks up its rarest run of the longest length that
it has. Only the names found there are matched with it. Patterns of wildcards alone look up the empty run,
which every name has.

The index holds only runs that some pattern asks about, so it stays small beside the names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.functions.text import fold_case, pattern_tokens
from contentlake.operators.paging import page_positions
from contentlake.session import materialize
from contentlake.sources.tables import Catalog

SCOPES = ("subject", "tag", "admin", "topic")
#: Scopes whose searches ignore letter case.
FOLDED_SCOPES = ("tag", "admin")
#: Series names are searched for articles as well; this marks those entries.
SERIES_OF_TOPICS = "topic by series"
RUN_LENGTHS = (3, 2, 1)


def distinct_searches(search_requests: DataFrame) -> DataFrame:
    """``scope, keyword, is_del, page`` of all different searches that can be answered."""
    return (
        search_requests.select(
            "scope", F.coalesce("keyword", F.lit("")).alias("keyword"), F.coalesce("is_del", F.lit(False)).alias("is_del"),
            F.coalesce("page", F.lit(0)).cast("long").alias("page"),
        )
        .where(F.col("scope").isin(*SCOPES) & (F.col("page") >= 0))
        .distinct()
    )


def _entries(cat: Catalog) -> DataFrame:
    """``source, is_del, id, name``: everything that can be found, under the name that is searched."""
    live_series = cat.subject.where(~F.col("is_del"))
    topics = cat.topic.join(live_series.select(F.col("id").alias("subject_id")), "subject_id", "left_semi")
    tables = {
        "subject": (cat.subject, "name"), "tag": (cat.tag, "name"), "admin": (cat.admin_account, "username"),
        "topic": (topics, "title"), SERIES_OF_TOPICS: (live_series, "name"),
    }
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(source).alias("source"), "is_del", F.col("id").cast("long").alias("id"), F.col(name).alias("name")) for source, (df, name) in tables.items()],
    )


def _runs(characters: Column, length: int) -> Column:
    """All runs of ``length`` characters; those that hold a null are left out."""
    starts = F.sequence(F.lit(0), F.size(characters) - length)
    runs = F.transform(starts, lambda i: F.concat(*[F.get(characters, i + k) for k in range(length)]))
    return F.when(F.size(characters) >= length, F.array_compact(runs)).otherwise(F.array().cast("array<string>"))


def _asked_runs(tokens: Column) -> Column:
    """The runs of the longest length that a pattern has between its wildcards."""
    characters = F.transform(tokens, lambda token: F.when(~token.isin("%", "_"), F.right(token, F.lit(1))))
    asked = F.array(F.lit(""))
    for length in reversed(RUN_LENGTHS):
        runs = _runs(characters, length)
        asked = F.when(F.size(runs) > 0, F.array_distinct(runs)).otherwise(asked)
    return asked


def _matches(patterns: DataFrame, entries: DataFrame) -> DataFrame:
    """``source, is_del, pattern, id`` of all entries that match a pattern of their source."""
    searched = F.when(F.col("source").isin(*FOLDED_SCOPES), fold_case(F.col("name"))).otherwise(F.col("name"))
    asked = materialize(patterns.select("source", "is_del", "pattern", F.explode(_asked_runs(F.col("tokens"))).alias("run")), "asked-runs")
    characters = F.split(F.col("text"), "")
    held = F.array_distinct(F.concat(F.array(F.lit("")), *[_runs(characters, length) for length in RUN_LENGTHS]))
    index = materialize(
        entries.select("source", "is_del", "id", searched.alias("text"))
        .select("source", "is_del", "id", "text", F.explode(held).alias("run"))
        .join(asked.select("source", "is_del", "run").distinct(), ["source", "is_del", "run"], "left_semi"),
        "name-index",
    )
    sizes = index.groupBy("source", "is_del", "run").count()
    size = F.coalesce("count", F.lit(0))
    rarest = (
        asked.join(sizes, ["source", "is_del", "run"], "left")
        .groupBy("source", "is_del", "pattern")
        .agg(F.min(F.struct(size.alias("size"), "run"))["run"].alias("run"))
    )
    found = rarest.join(index, ["source", "is_del", "run"]).where(F.like("text", F.col("pattern"), F.lit("\\")))
    return found.select("source", "is_del", "pattern", "id")


def answer_searches(cat: Catalog, search_requests: DataFrame) -> DataFrame:
    """One row per search and entry on its page, with the search's totals; one with ``pos`` 0 for an empty page.

    Columns: ``scope, keyword, is_del, page, pos, id, name, total_records, total_pages``.
    """
    keyword = F.when(F.col("scope").isin(*FOLDED_SCOPES), fold_case(F.col("keyword"))).otherwise(F.col("keyword"))
    searches = distinct_searches(search_requests).withColumn("tokens", pattern_tokens(keyword)).withColumn("pattern", F.array_join("tokens", ""))
    searches = materialize(searches, "searches")
    patterns = searches.select(F.col("scope").alias("source"), "is_del", "pattern", "tokens").distinct()
    by_series = patterns.where(F.col("source") == "topic").select(
        F.lit(SERIES_OF_TOPICS).alias("source"), F.lit(False).alias("is_del"), "pattern", "tokens"
    )
    entries = _entries(cat)
    matched = materialize(_matches(patterns.unionByName(by_series.distinct()), entries), "name-matches")

    series = matched.where(F.col("source") == SERIES_OF_TOPICS).select("pattern", F.col("id").alias("subject_id"))
    topics = cat.topic.select(F.col("subject_id").cast("long").alias("subject_id"), "is_del", "id")
    found = (
        matched.where(F.col("source") != SERIES_OF_TOPICS)
        .unionByName(series.join(topics, "subject_id").select(F.lit("topic").alias("source"), "is_del", "pattern", "id"))
        .distinct()
        .select(F.col("source").alias("scope"), "is_del", "pattern", "id", (-F.col("id")).alias("_newest"))
    )
    groups = ["scope", "is_del", "pattern"]
    asked = searches.select(*groups, "page")
    first_pages = asked.withColumn("page", F.lit(0).cast("long"))  # they carry the totals of searches past the end
    placed = page_positions(found, groups, "_newest").withColumn("page", F.col("page").cast("long"))
    shown = materialize(placed.join(asked.unionByName(first_pages).distinct(), [*groups, "page"], "left_semi"), "search-pages")
    totals = shown.select(*groups, "total_records", "total_pages").distinct()
    names = entries.where(F.col("source") != SERIES_OF_TOPICS).select(F.col("source").alias("scope"), "id", "name")
    page_rows = shown.select(*groups, "page", "pos", "id").join(names, ["scope", "id"])
    answered = searches.drop("tokens").join(totals, groups, "left").join(page_rows, [*groups, "page"], "left")
    return answered.select(
        "scope", "keyword", "is_del", "page", F.coalesce("pos", F.lit(0)).alias("pos"), "id", "name",
        F.coalesce("total_records", F.lit(0).cast("long")).alias("total_records"), F.coalesce("total_pages", F.lit(0).cast("long")).alias("total_pages"),
    )
