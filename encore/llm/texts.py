"""Text columns as flat NumPy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES, rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows and ``limit`` bytes of text, so that
    the arrays made from a run stay small. A longer text forms a run of its own."""
    if not batch.num_rows:
        return
    ends = bounds(batch.column(column))[1:] - bounds(batch.column(column))[0]
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + limit, "right"))))
        yield batch.slice(start, stop - start)
        start = stop


def bounds(column: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in the column's buffer: one more than there are rows."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    return offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the bounds of each text. Null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    ends = bounds(column)
    data = column.buffers()[2]
    if data is None:
        return np.zeros(0, np.uint8), ends * 0
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


#: A random-looking 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class RollingHash:
    """Hashes of any stretch of a sequence in constant time each, from prefix sums of
    ``value * base**position`` modulo 2**64."""

    BASE = 0x9E3779B97F4A7C15 | 5
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        cls = RollingHash
        if len(cls._powers) <= len(values):
            n = 2 * len(values) + 1
            back = pow(cls.BASE, -1, 1 << 64)
            cls._powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, cls.BASE, np.uint64)])
            cls._inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, back, np.uint64)])
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * cls._powers[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self._inverse[starts] + (stops - starts).astype(np.uint64))

    def every(self, length: int) -> np.ndarray:
        """Of each stretch of ``length`` values, by start."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length : length + n] - self.sums[:n]) * self._inverse[:n])


#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each word in ``data``, and the bounds of each text in words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SEPARATOR[data]
    starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
    stops = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    cuts = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]]) if len(cuts) else cuts
    if len(cuts):  # two texts that touch without a separator
        starts, stops = np.sort(np.r_[starts, cuts]), np.sort(np.r_[stops, cuts])
    return starts, stops, np.searchsorted(starts, ends)
