"""The cheapest edits that turn a sequence of chat turns into a well-formed conversation.

A well-formed conversation is empty, or alternates between user and assistant from a user's turn to an
assistant's, after a system turn at most. Every turn is a symbol: its role and its fault. Edits are
written as letters in order: Keep (free), Rerole to user or assistant (1), Delete (2), and Insert an empty
user or assistant turn (5). Turns with the fault ``DROP`` must be deleted, and those with the fault ``CUT``
cost 5 more if they stay. Of equally cheap edits, those whose letters come first in the alphabet are taken.

What a stretch of turns costs depends only on the state before and after it, so it is a small matrix;
matrices of neighbouring stretches are multiplied, with minimum and plus in place of plus and times. Since
conversations resemble each other, the sequences of a batch are first compressed together: as in Re-Pair,
the most frequent pair of neighbouring symbols becomes a new symbol, again and again. Each new symbol
needs one product, which all its occurrences share.

The letters of a product are kept as a pair of its parts' letters, so that long ones are never copied. Equally
cheap letters for one stretch never begin with each other (what the longer has more would cost more),
so the first in the alphabet stays the first whatever comes before or after.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Union

import numpy as np

Letters = Union[str, tuple["Letters", "Letters"]]
Way = Union[tuple[int, Letters], None]
Matrix = list[list[Way]]

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 1, 2, 5, 5

#: Initials of roles (others can't be kept), and faults. A turn's symbol is 3 times its role's place plus its fault.
ROLES = ("s", "u", "a", "")
FINE, CUT, DROP = range(3)
N_SYMBOLS = 3 * len(ROLES)

#: States: at the start, after a system turn, after a user's and after an assistant's. NEXT gives the state after a role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ACCEPTED = (START, ASSISTANT)

#: A pair becomes a symbol if it occurs this often, and makes up this share of the symbols left.
MIN_PAIRS, MIN_SHARE = 8, 0.002


def _comes_first(one: Letters, other: Letters) -> bool:
    """Whether ``one`` is before ``other`` in the alphabet; both must be put together alike."""
    pending = [(one, other)]
    while pending:
        one, other = pending.pop()
        if one is other:
            continue
        if isinstance(one, str):
            if one != other:
                return one < other
        else:
            pending += [(one[1], other[1]), (one[0], other[0])]
    return False


def _better(one: Way, other: Way) -> Way:
    if one is None or other is None:
        return one or other
    if one[0] != other[0]:
        return one if one[0] < other[0] else other
    return one if _comes_first(one[1], other[1]) else other


def _joined(before: Iterable[Way], after: Matrix) -> list[Way]:
    """The best ways to each state: first one of ``before``, then one of ``after``."""
    best: list[Way] = [None] * len(NEXT)
    for way, row in zip(before, after):
        if way is not None:
            for state, step in enumerate(row):
                if step is not None and (best[state] is None or way[0] + step[0] <= best[state][0]):
                    best[state] = _better(best[state], (way[0] + step[0], (way[1], step[1])))
    return best


def _product(first: Matrix, second: Matrix) -> Matrix:
    return [_joined(row, second) for row in first]


def _insertions() -> Matrix:
    """How inserted turns alone lead from state to state: at most a user's and an assistant's are needed."""
    ways: Matrix = [[(0, "") if a == b else None for b in range(len(NEXT))] for a in range(len(NEXT))]
    for state in range(len(NEXT)):
        for n in (1, 2):
            for way, role in ((way, role) for way in range(len(NEXT)) for role in "ua"):
                reached, target = ways[state][way], NEXT[way].get(role)
                if reached and target is not None and reached[0] == INSERT_COST * (n - 1) and ways[state][target] is None:
                    ways[state][target] = (reached[0] + INSERT_COST, reached[1] + INSERT)
    return ways


INSERTIONS = _insertions()


def _turn(symbol: int) -> Matrix:
    """The ways over one turn, after any insertions before it."""
    role, fault = ROLES[symbol // 3], symbol % 3
    ways: Matrix = [[None] * len(NEXT) for _ in NEXT]
    for start, inserted in enumerate(INSERTIONS):
        for state, way in enumerate(inserted):
            if way is None:
                continue
            steps = [(state, DELETE_COST, DELETE)]
            if fault != DROP:
                extra = CUT_COST if fault == CUT else 0
                steps += [(NEXT[state][new], REROLE_COST + extra, REROLE) for new in "ua" if new in NEXT[state]]
                steps += [(NEXT[state][role], extra, KEEP)] if role in NEXT[state] else []
            for target, cost, letter in steps:
                ways[start][target] = _better(ways[start][target], (way[0] + cost, way[1] + letter))
    return ways


TURNS = [_turn(symbol) for symbol in range(N_SYMBOLS)]


def compress(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The sequence with frequent pairs replaced, and the pair behind each new symbol.

    New symbols count up from ``N_SYMBOLS``. Negative symbols separate sequences and are never paired.
    """
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        size = N_SYMBOLS + len(rules)
        pairs = np.where((symbols[:-1] >= 0) & (symbols[1:] >= 0), symbols[:-1] * size + symbols[1:], -1)
        kinds, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(kinds) or counts.max() < max(MIN_PAIRS, MIN_SHARE * len(symbols)):
            break
        pair = int(kinds[counts.argmax()])
        at = np.flatnonzero(pairs == pair)
        if pair // size == pair % size:  # of overlapping pairs, every second one
            begins = np.diff(at, prepend=-2) > 1
            at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]
        rules.append(divmod(pair, size))
        symbols = symbols.copy()
        symbols[at] = size
        symbols = np.delete(symbols, at + 1)
    return symbols, rules


def _spelled(letters: Letters) -> str:
    parts, pending = [], [letters]
    while pending:
        part = pending.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            pending += [part[1], part[0]]
    return "".join(parts)


def cheapest_edits(conversations: Sequence[Sequence[int]]) -> list[tuple[int, str]]:
    """For each sequence of symbols, what the cheapest edits cost, and their letters."""
    ends = np.cumsum([len(own) + 1 for own in conversations])
    symbols = np.full(ends[-1] if len(ends) else 0, -1)
    symbols[np.delete(np.arange(len(symbols)), ends - 1)] = [symbol for own in conversations for symbol in own]
    short, rules = compress(symbols)
    matrices = list(TURNS)
    for first, second in rules:
        matrices.append(_product(matrices[first], matrices[second]))

    results, known, start = [], {}, 0
    for end in np.flatnonzero(short == -1).tolist():
        own = tuple(short[start:end].tolist())
        start = end + 1
        if own not in known:
            ways: list[Way] = [(0, ""), None, None, None]
            for symbol in own:
                ways = _joined(ways, matrices[symbol])
            finished = _joined(ways, INSERTIONS)
            cost, letters = _better(*(finished[state] for state in ACCEPTED))
            known[own] = cost, _spelled(letters)
        results.append(known[own])
    return results


def edited(turns: Iterable[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns that remain after the edits."""
    rows, result, state = iter(turns), [], START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = "assistant" if state == USER else "user"
        state = NEXT[state][role[0]]
        result.append((role, text))
    return result
