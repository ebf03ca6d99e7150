"""Report the faults of damaged conversations, and repair their structure by the cheapest edits.

A turn's fault is the first that fits: ``blank`` (nothing but white space), ``duplicate`` (an earlier turn has
its role and text) or ``truncated`` (the text does not end in a full stop, an exclamation or a question
mark). ``turn_grammar`` tells what edits cost and how the cheapest ones are found; blank and duplicate turns
must go.

Defined cases: turns are ordered by number, null numbers first, repeated numbers by role and text; null
roles and texts count as empty; only the first letter of a role counts, so turns of other roles than
system, user and assistant are deleted or change their role; repeated rows are duplicates; an empty table
gives an empty result; other columns are ignored. A conversation is repaired in one task, like the training
example that it becomes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.llm.text import BLANKS
from contentlake.llm.turn_grammar import CUT, DROP, FINE, ROLES, cheapest_edits, edited

FAULTS = ("blank", "duplicate", "truncated")
SENTENCE_ENDS = (".", "!", "?")
#: Roles that may follow each other, by their first letters.
NEIGHBOURS = {"su", "ua", "au"}


def faults(turns: list[tuple[str, str]]) -> Iterator[str | None]:
    """The first fault of every turn, or None."""
    seen = set()
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        if not text:
            yield "blank"
        elif turn in seen:
            yield "duplicate"
        else:
            yield None if text.endswith(SENTENCE_ENDS) else "truncated"
        seen.add(turn)


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: its faults, the edits and what they cost, and the repaired turns.

    Columns: ``conv_id``; ``gaps`` (missing turn numbers); how many turns are ``blank``, ``duplicate`` and
    ``truncated``; ``illegal`` (neighbouring turns whose roles may not follow each other); ``cost``; ``audit`` (the
    letters of the edits); ``repaired`` (role and text of each turn). ``conversations`` may name further
    conversations, of which no turn is left; they get zeros and empty values.
    """
    costs = {None: FINE, "truncated": CUT, "blank": DROP, "duplicate": DROP}
    counts = ", ".join(f"{name} long" for name in (*FAULTS, "illegal", "cost"))

    @F.pandas_udf(f"{counts}, audit string, repaired array<struct<role:string,text:string>>")
    def repair(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        all_turns = [list(zip(*conversation)) for conversation in zip(roles, texts)]
        all_faults = [list(faults(own)) for own in all_turns]
        letters = [[role[:1] for role, _ in own] for own in all_turns]
        symbols = [
            [3 * ROLES.index(letter if letter in ROLES else "") + costs[fault] for letter, fault in zip(*own)] for own in zip(letters, all_faults)
        ]
        rows = []
        for own, found, initials, (cost, audit) in zip(all_turns, all_faults, letters, cheapest_edits(symbols)):
            illegal = sum(a + b not in NEIGHBOURS for a, b in zip(initials, initials[1:]))
            repaired = [{"role": role, "text": text} for role, text in edited(own, audit)]
            rows.append((*map(found.count, FAULTS), illegal, cost, audit, repaired))
        return pd.DataFrame(rows, columns=[*FAULTS, "illegal", "cost", "audit", "repaired"])

    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    rows = turns.select(F.col(id_col).alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("conv_id")).distinct(), allowMissingColumns=True)
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    return gathered.select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), repair("turns.role", "turns.text").alias("out")
    ).select("conv_id", "gaps", "out.*")
