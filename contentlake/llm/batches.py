"""Arrow batches of texts, cut so that results of any size stay small in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000


def text_blocks(batches: Iterator[pa.RecordBatch], text_col: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``BLOCK_BYTES`` of text each; a longer text is a block of its own."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_col % batch.num_columns)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(size):
            end = max(start + 1, np.searchsorted(size, (size[start - 1] if start else 0) + BLOCK_BYTES))
            yield batch.slice(start, end - start)
            start = end
