"""Texts of an Arrow batch as one byte array, and hashes of any stretch of it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class StretchHash:
    """Hash of data[start:end] for arrays of starts and ends; equal bytes give equal hashes."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.prefix = np.zeros(n, dtype=np.uint64)
        np.cumsum(_RANDOM[data] * _powers(_BASE, n)[:-1], out=self.prefix[1:])
        self.shift = _powers(_INVERSE, n)

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.prefix[end] - self.prefix[start]) * self.shift[start]


def text_chunks(batch: pa.RecordBatch, column: str, size: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, next row, offsets, bytes) for runs of rows that hold about ``size`` bytes, one row at least.

    Offsets are relative to the bytes and have one entry more than there are rows; a null text is empty.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, raw, data = texts.buffers()
    offsets = np.frombuffer(raw, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        after = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, after, offsets[first: after + 1] - offsets[first], data[offsets[first]: offsets[after]]
        first = after
