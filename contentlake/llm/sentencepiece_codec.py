"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

Encoding starts from single characters. An agenda holds every adjacent pair of symbols whose join is
a piece, ordered by the piece's score and then by position; the best pair merges, and its new
neighbours enter the agenda. Characters that no piece covers become bytes.

No piece holds a space mark after another character, so a text falls into chunks (space marks and
what follows) that merge on their own, and a worker encodes each distinct chunk once while it stays
in a cache of bounded size. Per Arrow batch, the sentencepiece library encodes the chunks that are
new as well. Where the two differ the library's ids are used, and the document's ``n_corrected``
counts such chunks.

Defined cases: a null text is encoded like an empty one, to no ids; texts of any length are encoded
whole; repeated rows give repeated results; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from contentlake.llm.batches import text_blocks

#: Chunks that a worker remembers, in two halves: the older one is dropped when the newer is full.
CACHED_CHUNKS = 1_200_000
#: Characters up to which a chunk's agenda is a list.
SHORT = 64

SPACE = "▁"


class Chunks(dict):
    """The ids of chunks, encoded when first asked for. Holds about ``CACHED_CHUNKS``."""

    def __init__(self, merge: Callable[[str], list[int]]):
        super().__init__()
        self.merge, self.older, self.new = merge, {}, []

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids = self.older.get(chunk)
        if ids is None:
            ids = tuple(self.merge(chunk))
            self.new.append(chunk)
        self[chunk] = ids
        return ids

    def take_new(self) -> list[str]:
        """The chunks encoded since the last call. Drops the older half when the newer is full."""
        new, self.new = self.new, []
        if len(self) > CACHED_CHUNKS // 2:
            self.older = dict(self)
            self.clear()
        return new


class Agenda:
    """Merges symbols by the scores of a vocabulary's pieces."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self.ids = {self.library.id_to_piece(i): i for i in ids if not any(test(i) for test in special)}
        self.costs = {piece: -self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.chunks = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self.known = Chunks(self.merge)
        self.corrected: set[str] = set()

    def merge(self, chunk: str) -> list[int]:
        """The ids of one chunk."""
        symbols = self._merge_short(chunk) if len(chunk) <= SHORT else self._merge_long(chunk)
        try:
            return [self.ids[symbol] for symbol in symbols]
        except KeyError:
            spelled = ([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()] for s in symbols)
            return [*chain.from_iterable(spelled)]

    def _merge_short(self, chunk: str) -> list[str]:
        """Keeps the agenda as a list in text order: for a word, finding its minimum beats a heap."""
        cost, symbols = self.costs.get, list(chunk)
        agenda = [cost(pair, inf) for pair in map(str.__add__, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < inf:
            i = agenda.index(best)
            symbols[i] += symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(symbols[i] + symbols[i + 1], inf)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + symbols[i], inf)
        return symbols

    def _merge_long(self, chunk: str) -> list[str]:
        """Keeps the agenda as a heap, whose outdated pairs are skipped."""
        costs, symbols = self.costs, list(chunk)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        agenda = [
            (costs[pair], left, left + 1, pair)
            for left, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs
        ]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair or not symbols[left]:
                continue  # one of the two has merged since
            symbols[left], symbols[right] = pair, ""
            following = after[left] = after[right]
            if following < len(symbols):
                before[following] = left
                if (joined := pair + symbols[following]) in costs:
                    heappush(agenda, (costs[joined], left, following, joined))
            if (previous := before[left]) >= 0 and (joined := symbols[previous] + pair) in costs:
                heappush(agenda, (costs[joined], previous, left, joined))
        return [symbol for symbol in symbols if symbol]

    def encode(self, texts: list[str]) -> list[tuple[list[int], int]]:
        """Each text's ids, and how many of its chunks the library corrected."""
        split = [self.chunks(normal) for normal in self.library.normalize(texts)]
        coded = [[*chain.from_iterable(map(self.known.__getitem__, chunks))] for chunks in split]
        if self._check(self.known.take_new()):
            coded = [[*chain.from_iterable(map(self.known.__getitem__, chunks))] for chunks in split]
        fixed = [len(self.corrected.intersection(chunks)) for chunks in split] if self.corrected else [0] * len(split)
        return list(zip(coded, fixed))

    def _check(self, chunks: list[str]) -> bool:
        """Compares the ids of chunks with the library's, which replace them where they differ."""
        # the library puts a space mark before every text, but for empty ones
        chunks = [chunk for chunk in chunks if len(chunk) > 1 and chunk[0] == SPACE]
        expected = self.library.encode([chunk[1:].replace(SPACE, " ") for chunk in chunks], num_threads=1)
        wrong = {chunk: tuple(ids) for chunk, ids in zip(chunks, expected) if self.known[chunk] != tuple(ids)}
        self.known.update(wrong)
        self.corrected.update(wrong)
        return bool(wrong)


@lru_cache(maxsize=1)
def _agenda(model: bytes) -> Agenda:
    """The worker's encoder, kept from task to task."""
    return Agenda(model)


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, decoded, n_corrected) for every row: its piece ids and the text they decode to.

    The driver reads the vocabulary file and sends it (under 1 MB) along with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    slim = docs.select(id_col, text_col)
    schema = StructType([slim.schema[id_col], *StructType.fromDDL("ids array<int>, decoded string, n_corrected int")])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        agenda = _agenda(model)
        for block in text_blocks(batches, 1):
            coded = agenda.encode([text or "" for text in block.column(1).to_pylist()])
            ids = pa.array([np.array(ids, np.int32) for ids, _ in coded], pa.list_(pa.int32()))
            decoded = pa.array(agenda.library.decode([ids for ids, _ in coded]), pa.string())
            fixed = pa.array([n for _, n in coded], pa.int32())
            yield pa.RecordBatch.from_arrays([block.column(0), ids, decoded, fixed], schema.names)

    return slim.mapInArrow(code, schema)
