"""UTF-8 bytes of an Arrow text column, and 64-bit fingerprints of byte ranges.

Operators that look at every word or byte of a corpus work on the bytes as they
lie in the Arrow buffer: one set of numpy calls serves many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once. A longer document makes a slice of its own.
SLICE_BYTES = 1 << 20

_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN = 0x9E3779B97F4A7C15
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lane: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_GOLDEN) + np.uint64(lane))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have[:n]


class Fingerprints:
    """Fingerprints of any range of ``values``, each in constant time.

    A prefix sum of value times base**position is kept; a range's share of it,
    divided by base**start, depends on the range's content alone. Two ``lane``
    numbers give independent fingerprints, for 128 bits together.
    """

    def __init__(self, values: np.ndarray, lane: int = 0):
        base = _BASES[lane]
        terms = _byte_values(lane)[values] if values.dtype == np.uint8 else mix(values + np.uint64(lane))
        terms *= _powers(base, len(values))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._inverse = pow(base, -1, 1 << 64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _powers(self._inverse, len(self._sums))[start])

    def rolling(self, width: int) -> np.ndarray:
        """Fingerprints of all ranges of ``width`` values, by start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:n]) * _powers(self._inverse, n)) if n else np.zeros(0, dtype=np.uint64)


def text_slices(batch: pa.RecordBatch, column: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole rows with about ``limit`` bytes of text each.

    Yields the rows, their text as one byte array and the offsets at which each
    row's text starts (one more than rows). A null text counts as empty.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(content, dtype=np.uint8) if content is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        cut = offsets[row : last + 1]
        yield batch.slice(row, last - row), content[cut[0] : cut[-1]], cut - cut[0]
        row = last


def byte_set(*values: int | tuple[int, int]) -> np.ndarray:
    """A lookup table of 256 booleans, true for the given bytes and inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for v in values:
        low, high = v if isinstance(v, tuple) else (v, v)
        table[low : high + 1] = True
    return table


# Words are runs of anything but space and the control characters tab to carriage return.
WORD_BYTES = ~byte_set(0x20, (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that don't cross a document's edge."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.flatnonzero(inside & (~before | edge[:-1])), np.flatnonzero(inside & (~after | edge[1:])) + 1


def owners(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The document in which each byte position lies."""
    return np.searchsorted(offsets, positions, side="right") - 1


def count_within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True values per document."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])
