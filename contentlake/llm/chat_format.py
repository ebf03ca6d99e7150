"""Render conversations with a chat template and find every turn in the output.

The template is a black box: any function from a list of (role, text) turns to a string. Growing
prefixes of a conversation are rendered, and each output is compared with the one before:

* What the new turn adds behind the unchanged part is the turn's span.
* Rendering the turn with two different one-character texts shows where the text itself starts and
  ends, whatever marks the template puts around it.
* A template that changes what it said before (by dropping old turns, say) can't be used for training
  on single turns. Such conversations are flagged and get no spans.

The loss mask covers the texts of assistant turns. ``tagged`` is a template that puts each turn
between control strings and escapes such strings inside texts, so that no text can pose as a turn;
``read_back`` gives back the turns of its output.

Defined cases: null texts count as empty ones and null roles as empty names; turns are ordered by
number, repeated numbers by role and text, null numbers first; repeated rows are repeated turns; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that common chat templates treat as marks.
CONTROL = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(f"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)


def escape(text: str) -> str:
    """Doubles backslashes, and breaks control strings with a single one after the first character."""
    return _CONTROL.sub(lambda found: f"{found[0][0]}\\{found[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


@lru_cache(maxsize=4096)
def _block(turn: Turn) -> str:
    """One turn between control strings; remembered, since growing prefixes repeat it."""
    role, text = turn
    return f"{OPEN}{escape(role)}\n{escape(text)}{CLOSE}\n"


def tagged(turns: Sequence[Turn]) -> str:
    """One block per turn: the role, a line break, and the text, between control strings."""
    return "".join(map(_block, turns))


def read_back(formatted: str) -> list[Turn]:
    """The turns of an output of ``tagged``; roles must not hold line breaks."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def locate(turns: Sequence[Turn], template: Template) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """The rendered conversation, and per turn where its span and its text start and end.

    There are no positions (None) if the template rewrites history.
    """
    shown, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        output = template(turns[: i + 1])
        if not output.startswith(shown):
            return template(turns), None
        probes = [template([*turns[:i], (role, mark)])[len(shown) :] for mark in "ab"]
        start = len(shown) + len(os.path.commonprefix(probes))
        tail = len(os.path.commonprefix([probe[::-1] for probe in probes]))
        spans.append((len(shown), len(output), start, len(output) - tail))
        shown = output
    return shown, spans


def format_conversations(
    turns: DataFrame, template: Template = tagged, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", trained_role: str = "assistant",
) -> DataFrame:
    """(conv_id, formatted, spans, loss_mask, rewrites_history) for every conversation.

    ``spans`` has a struct per turn: role, start, end, text_start, text_end. ``loss_mask`` lists the
    ranges (start, end) to train on. All positions are code points, ends exclusive.
    """
    schema = (
        "formatted string, spans array<struct<role:string,start:int,end:int,text_start:int,text_end:int>>, "
        "loss_mask array<struct<start:int,end:int>>, rewrites_history boolean"
    )

    @F.pandas_udf(schema)
    def render(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for conversation in zip(roles, texts):
            own = list(zip(*conversation))
            formatted, found = locate(own, template)
            spans = [dict(zip(("role", "start", "end", "text_start", "text_end"), (role, *at))) for (role, _), at in zip(own, found or [])]
            mask = [{"start": s["text_start"], "end": s["text_end"]} for s in spans if s["role"] == trained_role]
            rows.append((formatted, spans, mask, found is None))
        return pd.DataFrame(rows, columns=["formatted", "spans", "loss_mask", "rewrites_history"])

    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    gathered = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", render("turns.role", "turns.text").alias("out")).select("conv_id", "out.*")


def read_outputs(formatted: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns, loss) read back from outputs of the ``tagged`` template.

    ``turns`` holds role and text of every turn on lines of their own; ``loss`` joins the texts
    under the loss mask.
    """

    @F.pandas_udf("n_turns long, turns string, loss string")
    def read(outputs: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for output, start, end in zip(outputs, starts, ends):
            turns = read_back(output)
            loss = "".join(unescape(output[a:b]) for a, b in zip(start, end))
            rows.append((len(turns), "".join(f"{role}\n{text}\n" for role, text in turns), loss))
        return pd.DataFrame(rows, columns=["n_turns", "turns", "loss"])

    out = read("formatted", "loss_mask.start", "loss_mask.end")
    return formatted.select("conv_id", "formatted", out.alias("read")).select("conv_id", "formatted", "read.*")
