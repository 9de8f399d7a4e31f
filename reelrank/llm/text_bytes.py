"""UTF-8 bytes of many texts as one array, for work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time; the arrays made from it take some tens of times as much memory.
SLICE_BYTES = 4_000_000


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text begins (with the end last)."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, borders, data = texts.buffers()
    begin = np.frombuffer(borders, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return everything[begin[0] : begin[-1]], begin - begin[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``texts`` in pieces of about ``most`` bytes, each with the row it begins at; a text is never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        done = ends[row - 1] if row else 0
        after = max(row + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield row, texts.slice(row, after - row)
        row = after
