"""Numbers for the words of a block of texts, so that numpy can compare them."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The codes of all words in order, how many words each text has, and the words by code.

    Words are runs of anything but the six ASCII blanks, in UTF-8; null texts have none.
    """
    codes: defaultdict[bytes, int] = defaultdict()
    codes.default_factory = codes.__len__
    words = [(text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist()]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    coded = np.fromiter(map(codes.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
    return coded, counts, list(codes)
