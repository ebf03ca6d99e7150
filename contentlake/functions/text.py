"""Text expressions: search patterns, tag lists, cookies, clock text, JSON and lengths."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake import SITE_TIME_ZONE

_LIKE_SPECIALS = "%_\\"


def like_pattern(keyword: str) -> str:
    """Turn a search keyword into a LIKE pattern with ``\\`` as the escape character.

    The keyword is wrapped as ``%keyword%`` first, then read left to right: ``%`` and ``_``
    stay wildcards, a backslash before ``%``, ``_`` or ``\\`` makes it literal, and a
    backslash before any other character is dropped. A trailing backslash therefore
    escapes the closing ``%``.
    """
    wrapped = f"%{keyword}%"
    out: list[str] = []
    i = 0
    while i < len(wrapped):
        ch = wrapped[i]
        if ch == "\\":
            nxt = wrapped[i + 1] if i + 1 < len(wrapped) else ""
            if nxt and nxt in _LIKE_SPECIALS:
                out.append("\\" + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def matches(col: Column, keyword: str, ignore_case: bool = False) -> Column:
    """``col`` matches the search keyword (see :func:`like_pattern`)."""
    pattern = F.lit(like_pattern(keyword))
    if ignore_case:
        return F.like(fold_case(col), fold_case(pattern), F.lit("\\"))
    return F.like(col, pattern, F.lit("\\"))


def pattern_tokens(keyword: Column) -> Column:
    """The pieces of every keyword's LIKE pattern: ``%``, ``_``, and single characters, escaped where needed.

    Joined, they make the pattern of :func:`like_pattern`, but for repeated ``%`` that mean the same.
    """
    pieces = F.regexp_extract_all(F.concat(F.lit("%"), keyword, F.lit("%")), F.lit(r"(?s)\\[%_\\]|."), 0)
    kept = F.filter(pieces, lambda piece: piece != "\\")
    return F.filter(F.transform(kept, lambda piece, i: F.when((piece == "%") & F.get(kept, i - 1).eqNullSafe("%"), "").otherwise(piece)), lambda piece: piece != "")


@lru_cache(maxsize=1)
def _folded_letters() -> tuple[str, str]:
    """All letters that simple case folding changes, and what it makes of them."""
    before, after = [], []
    for letter in map(chr, range(0x110000)):
        folded = next((form for form in (letter.casefold(), letter.lower()) if len(form) == 1), letter)
        if folded != letter:
            before.append(letter)
            after.append(folded)
    return "".join(before), "".join(after)


def fold_case(col: Column) -> Column:
    """``col`` with letters that differ only in case made equal, one by one (Unicode simple case folding).

    Unlike ``lower``, this treats a letter the same wherever it stands, a Greek sigma at the end of a word too.
    """
    return F.translate(col, *_folded_letters())


def tag_pieces(df: DataFrame, tags_col: str = "tags", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per comma-separated piece of ``tags_col``: ``keep`` columns, ``pos`` and ``name``.

    Pieces are kept exactly (no trimming, empty pieces kept); ``''`` and null give no pieces.
    """
    return df.where(F.col(tags_col).isNotNull() & (F.col(tags_col) != "")).select(
        *keep, F.posexplode(F.split(F.col(tags_col), ",", -1)).alias("pos", "name")
    ).withColumn("pos", F.col("pos").cast("int"))


def join_tags(names: Column) -> Column:
    """Comma-joined tag names; ``''`` when there are none."""
    return F.coalesce(F.array_join(names, ","), F.lit(""))


# White space: the Unicode White_Space characters
# (tab, line feed, vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space).
_SPACES = "\\t\\n\\x{0B}\\f\\r\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"


def trim_spaces(col: Column) -> Column:
    """``col`` without white space at its ends (any Unicode white space)."""
    return F.regexp_replace(col, rf"\A[{_SPACES}]+|[{_SPACES}]+\z", "")


def cookie_value(header: Column, name: str) -> Column:
    """Value of the first cookie item named exactly ``name``.

    The header is split at ``;``; items without exactly one ``=`` are skipped; name and
    value are trimmed of white space. Null when the header is null or has no such item.
    """
    items = F.split(header, ";", -1)
    pairs = F.transform(items, lambda it: F.split(it, "=", -1))
    kept = F.filter(pairs, lambda p: (F.size(p) == 2) & (trim_spaces(p[0]) == F.lit(name)))
    return F.when(F.size(kept) > 0, trim_spaces(F.get(kept, 0)[1]))


def dateline_text(epoch_seconds: Column, zone: str = SITE_TIME_ZONE) -> Column:
    """Epoch seconds as ``yyyy/MM/dd HH:mm:ss`` wall-clock text in ``zone``.

    Independent of the session zone: the UTC wall-clock time is built from the epoch value by
    arithmetic, shifted from UTC into ``zone``, and formatted as a zone-less local time.
    """
    seconds = epoch_seconds.cast("long")
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    of_day = seconds - F.floor(seconds / 86400) * 86400
    utc_wall = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (of_day / 3600).cast("int"), ((of_day % 3600) / 60).cast("int"), (of_day % 60).cast("int"),
    )
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.date_format(local, "yyyy/MM/dd HH:mm:ss")


def within_limit(col: Column, limit: int) -> Column:
    """At most ``limit`` characters, except that an excess made only of spaces is allowed."""
    return F.length(F.rtrim(col)) <= limit


def is_plain_int(col: Column) -> Column:
    """One or more ASCII digits whose value fits a 32-bit signed integer."""
    digits = col.rlike(r"^[0-9]+\z")  # $ would also match before a final line break
    stripped = F.regexp_replace(col, "^0+(?=[0-9])", "")
    fits = (F.length(stripped) < 10) | ((F.length(stripped) == 10) & (stripped <= F.lit("2147483647")))
    return F.coalesce(digits & fits, F.lit(False))


def to_int(col: Column) -> Column:
    """The value of a plain ASCII integer text, else null."""
    return F.when(is_plain_int(col), F.regexp_replace(col, "^0+(?=[0-9])", "").cast("int"))
