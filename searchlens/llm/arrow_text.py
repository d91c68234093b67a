"""Texts of Arrow batches as flat byte arrays, for vectorised work in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from searchlens.session import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 1 << 19


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each text
    starts (one more entry marks the end).  Null texts have no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
           ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` of text each, so
    temporary arrays stay small whatever the batch holds.  A longer text comes
    alone."""
    lengths = np.diff(flat_bytes(batch.column(column))[1])
    start, held = 0, 0
    for row, length in enumerate(lengths):
        if row > start and held + length > max_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += length
    if start < batch.num_rows:
        yield batch.slice(start)


def sums_per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between successive starts (0 for none)."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(starts) > 0)
    if len(filled):
        out[filled] = np.add.reduceat(values, starts[filled], axis=0)
    return out
