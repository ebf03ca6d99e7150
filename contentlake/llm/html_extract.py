"""Extract the main text of web pages by learning each host's template.

Pages of one host share a template. Every page's tree of blocks is aligned with a few reference pages of
its host, a typical one and others chosen by hash, by simple tree matching: two nodes match if their tags agree, and their children are paired
in order so that most nodes match. Equal parts are paired first, so that long pages align fast. Blocks whose text equals the matched one in most of the host's
pages are template; slots whose text varies hold content. Pages with the same longest text of
their own count once, and so do those that share over half of their text with the same reference page, so that
copies and versions of an article don't pass for template. Elements that never hold an article (menus, forms, scripts) and those
whose class or id is the name of an advert, a notice, a sidebar or reader comments are left out as well, unless
the page's body, main part or an article is in them.

All pages take part in learning; what is gathered per host is its reference pages and counts per node,
so a host with a third of all pages is spread over many tasks. The reference pages are broadcast up
to ``MAX_BROADCAST_CHARS`` characters, the templates up to ``MAX_BROADCAST_HOSTS`` hosts, and both are
joined by host beyond.

Defined cases: null or empty pages have an empty text; broken markup is read as far as it goes, and a
tag cut off at the end is dropped; a page alone on its host, or without a URL, has no template to learn
and keeps all but the excluded elements; repeated rows give repeated results; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.llm.url_filter import host_and_path
from contentlake.session import materialize

MAX_BROADCAST_CHARS, MAX_BROADCAST_HOSTS = 32_000_000, 100_000
#: Pages with different articles that a block must recur in, and their least share.
MIN_PAGES, MIN_SHARE = 3, 0.8
#: Reference pages of a host. A block in most pages is in one of them, even if another is a stub.
N_REFERENCES = 3
#: Elements nested deeper hang on the element at this depth.
MAX_DEPTH = 60

#: Elements that end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split()
)
#: Elements that never hold an article's text.
EXCLUDED = frozenset("aside button footer form head iframe nav noscript object script select style svg template textarea title".split())
#: Elements that are never left out, nor is any element around them.
KEPT = frozenset(["article", "body", "main"])
#: Classes and ids that mark other parts of a page.
EXCLUDED_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu "
    "nav navbar navigation newsletter notice notices popup promo related share sharing sidebar sponsor sponsored "
    "subscribe".split()
)
#: Elements that end a piece of text but hold none.
VOID = frozenset(["br", "hr"])

_CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


class Node:
    """An element, or a run of text (tag ``#text``)."""

    __slots__ = ("tag", "text", "children", "excluded", "number", "parent")

    def __init__(self, tag: str, excluded: bool, text: str = "", parent: Node | None = None):
        self.tag, self.excluded, self.text, self.children, self.number, self.parent = tag, excluded, text, [], -1, parent


class _Blocks(HTMLParser):
    """Builds the tree of block elements; inline elements only add text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", False)
        self.open = [self.root]
        self.parts: list[str] = []
        self.texts: list[Node] = []
        self.nodes: list[Node] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            leaf = Node("#text", False, text, self.open[-1])
            self.nodes.append(leaf)
            leaf.number = len(self.texts)
            self.texts.append(leaf)
            self.open[-1].children.append(leaf)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS or tag in EXCLUDED:
            self.flush()
            self.close_to("p")  # a paragraph holds no blocks
            if tag == "li":
                self.close_to("li", stop=("ul", "ol", "menu"))
            if tag not in VOID and tag != "html":
                names = " ".join(value or "" for name, value in attrs if name in ("class", "id")).lower().split()
                parent = self.open[-1]
                excluded = tag in EXCLUDED or not EXCLUDED_WORDS.isdisjoint(names)
                if tag == "header" and not any(node.tag in ("article", "main") for node in self.open):
                    excluded = True
                node = Node(tag, excluded, parent=parent)
                self.nodes.append(node)
                if tag in KEPT:
                    for around in (*self.open, node):
                        around.excluded = False
                (self.open[MAX_DEPTH] if len(self.open) > MAX_DEPTH else parent).children.append(node)
                self.open.append(node)

    def handle_endtag(self, tag):
        if (tag in BLOCKS or tag in EXCLUDED) and any(node.tag == tag for node in self.open[1:]):
            self.flush()
            self.close_to(tag)

    def close_to(self, tag: str, stop: tuple[str, ...] = ()) -> None:
        """Closes the innermost open ``tag`` and what is open in it, unless a ``stop`` element is nearer."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in stop:
                return

    def handle_data(self, data):
        self.parts.append(data)


def blocks(html: str | None) -> tuple[Node, list[Node]]:
    """The tree of a page's blocks, and its runs of text in page order."""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html or ""))
    parser.close()
    parser.flush()
    for node in parser.nodes:  # parents come first
        node.excluded = node.excluded or node.parent.excluded
    return parser.root, parser.texts


@lru_cache(maxsize=256)
def _reference(html: str) -> Node:
    """A reference page's tree, kept while a worker reads pages of its host."""
    return blocks(html)[0]


def _n_chars(node: Node) -> int:
    """The length of the texts below a node that are not excluded."""
    return 0 if node.excluded else len(node.text) + sum(map(_n_chars, node.children))


class Shared(NamedTuple):
    """A node as far as it leads to texts that both pages hold."""

    key: int  # equal for equal tags and texts
    weight: int  # the score of the node against an equal one
    node: Node
    children: list[Shared]


def _shared(node: Node, texts: set[str]) -> Shared | None:
    if node.tag == "#text":
        return Shared(hash(node.text), 2, node, []) if node.text in texts else None
    children = [child for child in (_shared(child, texts) for child in node.children) if child]
    if not children:
        return None
    return Shared(hash((node.tag, *(c.key for c in children))), 1 + sum(c.weight for c in children), node, children)


def _texts(node: Node | Shared) -> Iterator[Node]:
    """The runs of text below a node, in page order."""
    if not node.children:
        yield getattr(node, "node", node)
    for child in node.children:
        yield from _texts(child)


def align(page: Node, reference: Node) -> list[tuple[Node, Node]]:
    """Pairs of matching texts of two trees with the same root tag, by simple tree matching.

    Texts that only one page holds are content wherever they stand, so they are left out first.
    """
    texts = {node.text for node in _texts(page)} & {node.text for node in _texts(reference)} - {""}
    a, b = _shared(page, texts), _shared(reference, texts)
    return _match(a, b)[1] if a and b else []


def _match(a: Shared, b: Shared) -> tuple[int, list[tuple[Node, Node]]]:
    """The number of matching nodes below and with two nodes of one tag; equal texts count double."""
    if a.key == b.key:
        return a.weight, list(zip(_texts(a), _texts(b)))
    if a.node.tag == "#text":
        return 1, [(a.node, b.node)]
    score, pairs = _match_lists(a.children, b.children)
    return 1 + score, pairs


def _match_lists(xs: list[Shared], ys: list[Shared]) -> tuple[int, list[tuple[Node, Node]]]:
    """Pairs two lists of children in order: equal ones first, then what lies between them."""
    if not xs or not ys:
        return 0, []
    equal = _equal_places(xs, ys)
    if not equal:
        return _match_best(xs, ys)
    score, pairs, i, j = 0, [], 0, 0
    for x, y in [*equal, (len(xs), len(ys))]:
        found = [_match_lists(xs[i:x], ys[j:y])]
        if x < len(xs):
            found.append(_match(xs[x], ys[y]))
        for more, matched in found:
            score += more
            pairs += matched
        i, j = x + 1, y + 1
    return score, pairs


def _equal_places(xs: list[Shared], ys: list[Shared]) -> list[tuple[int, int]]:
    """Places of equal children, increasing in both lists: of each kind, the first goes with the first, and so on."""
    places = defaultdict(list)
    for j in range(len(ys) - 1, -1, -1):
        places[ys[j].key].append(j)
    lasts, ends, steps = [], [], []  # the least end of a run of each length, and the step that it ends with
    for i, x in enumerate(xs):
        if places.get(x.key):
            j = places[x.key].pop()
            length = bisect_left(lasts, j)
            lasts[length:length + 1], ends[length:length + 1] = [j], [len(steps)]
            steps.append((i, j, ends[length - 1] if length else None))
    run, at = [], ends[-1] if ends else None
    while at is not None:
        i, j, at = steps[at]
        run.append((i, j))
    return run[::-1]


def _match_best(xs: list[Shared], ys: list[Shared]) -> tuple[int, list[tuple[Node, Node]]]:
    """Pairs two lists without equal children in order, so that most nodes match."""
    best = [[(0, None)] * (len(ys) + 1)]
    for x in xs:
        above, row = best[-1], [(0, None)]
        for j, y in enumerate(ys):
            choice = max((above[j + 1][0], 1), (row[j][0], 2))
            step = None
            if x.node.tag == y.node.tag:
                score, pairs = _match(x, y)
                if above[j][0] + score >= choice[0]:
                    choice, step = (above[j][0] + score, 3), pairs
            row.append((choice[0], step if choice[1] == 3 else choice[1]))
        best.append(row)
    matched, i, j = [], len(xs), len(ys)
    while i and j:
        step = best[i][j][1]
        if step == 1:
            i -= 1
        elif step == 2:
            j -= 1
        else:
            matched.append(step)
            i, j = i - 1, j - 1
    return best[-1][-1][0], [pair for pairs in reversed(matched) for pair in pairs]


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) for every page; blocks are joined by empty lines."""
    host = F.nullif(host_and_path(F.col(url_col))[0], F.lit(""))
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    cut_off = ~F.contains("html", F.lit("</body>"))
    n_tags = F.length("html") - F.length(F.replace("html", F.lit("<"), F.lit("")))
    hosted = pages.where("host is not null and html is not null")
    usual = materialize(hosted.groupBy("host").agg(F.percentile_approx(n_tags, 0.5).alias("usual_tags")), "usual-pages")
    if usual.count() <= MAX_BROADCAST_HOSTS:
        usual = F.broadcast(usual)
    typical = F.min_by("html", F.struct(cut_off, F.abs(n_tags - F.col("usual_tags")), F.xxhash64("html")))
    by_hash = [F.min_by("html", F.struct(cut_off, F.xxhash64("html", F.lit(k)))) for k in range(1, N_REFERENCES)]
    references = materialize(
        hosted.join(usual, "host").groupBy("host").agg(F.array_distinct(F.array(typical, *by_hash)).alias("references")),
        "reference-pages",
    )
    n_chars = F.length(F.array_join("references", ""))
    small = (references.agg(F.sum(n_chars)).first()[0] or 0) <= MAX_BROADCAST_CHARS

    @F.pandas_udf("version_of int, blocks array<struct<text:string,slots:array<int>,excluded:boolean>>")
    def read(html: pd.Series, references: pd.Series) -> pd.DataFrame:
        rows = []
        for page, models in zip(html, references):
            root, texts = blocks(page)
            slots, version_of = [[] for _ in texts], None
            for k, model in enumerate(models if models is not None else []):
                reference = _reference(model)
                shared = [(a, b) for a, b in align(root, reference) if a.text == b.text]
                for a, b in shared:  # a slot is a reference block whose text recurs in this page
                    slots[a.number].append(b.number * N_REFERENCES + k)
                n_shared = sum(len(a.text) for a, _ in shared if not a.excluded)
                if version_of is None and 2 * n_shared > max(_n_chars(root), _n_chars(reference)):
                    version_of = k
            rows.append((version_of, [{"text": t.text, "slots": slots[t.number], "excluded": t.excluded} for t in texts]))
        return pd.DataFrame(rows, columns=["version_of", "blocks"]).astype({"version_of": "Int32"})

    joined = pages.join(F.broadcast(references) if small else references, "host", "left")
    own = F.filter("blocks", lambda b: ~b["excluded"] & (F.size(b["slots"]) == 0))
    longest = F.array_max(F.transform(own, lambda b: F.struct(F.length(b["text"]), b["text"])))
    aligned = materialize(
        joined.select("page_id", "url", "host", read("html", "references").alias("read")).select("page_id", "url", "host", "read.*")
        .withColumn("article", F.coalesce(F.col("version_of").cast("long"), F.xxhash64(longest))),
        "page-blocks",
    )

    articles = aligned.where("host is not null").groupBy("host", "article").agg(F.count("*").alias("copies"))
    n_articles = articles.groupBy("host").agg(F.count("*").alias("n_articles"))
    recurring = materialize(
        aligned.select("host", "article", F.explode(F.flatten("blocks.slots")).alias("slot")).where("host is not null").distinct()
        .groupBy("host", "slot").agg(F.count("*").alias("n"))
        .join(n_articles, "host").where((F.col("n") >= MIN_PAGES) & (F.col("n") >= MIN_SHARE * F.col("n_articles")))
        .groupBy("host").agg(F.collect_set("slot").alias("template")),
        "templates",
    )
    if recurring.count() <= MAX_BROADCAST_HOSTS:
        recurring = F.broadcast(recurring)
    content = F.filter("blocks", lambda b: ~b["excluded"] & ~F.coalesce(F.arrays_overlap("template", b["slots"]), F.lit(False)))
    return aligned.join(recurring, "host", "left").select(
        "page_id", "url", F.array_join(F.transform(content, lambda b: b["text"]), "\n\n").alias("text")
    )
