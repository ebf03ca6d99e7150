"""Suggest live tags that an article's text names but that it doesn't carry.

Tags are never compared with all texts. Each name is known by its first word (or, for names in Han characters alone,
by its first character). Wherever a name occurs, that word stands in the text as well, with no letter or digit
touching it. So at every word of a text, only names that are known by it can occur, and whether one does is looked
up by the text around the word. Names that share a word, however many, are looked up once per length.

Articles are dealt into blocks that search for all tags, each text being read once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.functions.text import fold_case, trim_spaces
from contentlake.operators.views import _published_base
from contentlake.sources.tables import Catalog

#: Articles are searched so many at a time.
BLOCK_ARTICLES = 2_000
# The class names the usual letters first, since looking up a letter's script is slow.
_WORD_CHARACTER = r"[a-zA-Z0-9[\p{L}\p{Nd}&&[^\p{IsHan}]]]"
_HAN = r"[\x{2E80}-\x{10FFFF}&&\p{IsHan}]"
_KNOWN_BY = re.compile("a+|一")
_UNKNOWN = None, False, False


def _kinds(text: Column) -> Column:
    """``text`` with an ``a`` for every letter or digit and a ``一`` for every Han character."""
    return F.regexp_replace(F.regexp_replace(text, _WORD_CHARACTER, "a"), _HAN, "一")


class _Names:
    """Names to look for, by the word that each is known by."""

    def __init__(self, tags: pa.Table):
        self.tags = defaultdict(list)
        self.known = {}  # where a name's word starts, and whether no letter or digit may touch the name's start and end
        self.shapes = defaultdict(set)  # where names known by a word begin, seen from the word, and their lengths
        for tag_id, name, kinds in zip(*(tags[column].to_pylist() for column in ("tag_id", "folded", "kinds"))):
            word = re.search("a+", kinds) or _KNOWN_BY.search(kinds)
            if word:
                self.tags[name].append(tag_id)
                self.known[name] = word.start(), kinds[0] != "一", kinds[-1] != "一"
                self.shapes[name[word.start() : word.end()]].add((word.start(), len(name)))

    def places(self, text: str, kinds: str) -> Counter[str]:
        """How often each name occurs in ``text`` without being part of another word."""
        found = Counter()
        for word in _KNOWN_BY.finditer(kinds):
            for before, length in self.shapes.get(text[word.start() : word.end()], ()):
                start = word.start() - before
                end = start + length
                if start < 0 or end > len(text):
                    continue
                at, apart_before, apart_after = self.known.get(text[start:end], _UNKNOWN)
                if at == before and not (apart_before and kinds[max(start - 1, 0) : start] == "a") and not (apart_after and kinds[end : end + 1] == "a"):
                    found[text[start:end]] += 1
        return found


def _search(articles: pa.Table, tags: pa.Table) -> pa.Table:
    """``id, tag_id, in_title, in_body`` for every tag whose name occurs in an article of the block."""
    names = _Names(tags)
    rows = []
    for batch in articles.to_batches(max_chunksize=100):
        for article in batch.to_pylist():
            title, body = (names.places(article[place], article[f"{place}_kinds"]) for place in ("title", "md"))
            rows += [(article["id"], tag_id, title[name], body[name]) for name in title | body for tag_id in names.tags[name]]
    columns = zip(*rows) if rows else ((),) * 4
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["id", "tag_id", "in_title", "in_body"])


def tag_suggestions(cat: Catalog) -> DataFrame:
    """``id, tag_id, name, in_title, in_body`` for every published article and tag to suggest.

    Letter case is ignored. A letter or digit that touches the name makes it part of another word, but Han
    characters may touch anything. Places may overlap.
    """
    live = cat.tag.where(~F.col("is_del")).select(F.col("id").alias("tag_id"), "name")
    tags = live.select("tag_id", fold_case(trim_spaces(F.col("name"))).alias("folded")).withColumn("kinds", _kinds(F.col("folded")))
    n_blocks = cat.topic_content.count() // BLOCK_ARTICLES + 1
    every_block = tags.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    bodies = cat.topic_content.select(F.col("topic_id").alias("id"), "md")
    texts = _published_base(cat, bodies).select("id", *[fold_case(F.coalesce(place, F.lit(""))).alias(place) for place in ("title", "md")])
    blocks = texts.select("*", *[_kinds(F.col(place)).alias(f"{place}_kinds") for place in ("title", "md")], F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block"))
    found = blocks.groupBy("block").cogroup(every_block.groupBy("block")).applyInArrow(_search, "id long, tag_id int, in_title long, in_body long")
    carried = cat.topic_tag.where(~F.col("is_del")).select(F.col("topic_id").alias("id"), "tag_id")
    return found.join(carried, ["id", "tag_id"], "left_anti").join(live, "tag_id").select("id", "tag_id", "name", "in_title", "in_body")
