"""Word positions and word hashes of UTF-8 text columns, computed on whole Arrow batches with numpy.

Texts are scanned as bytes in slices of about ``SLICE_BYTES``, so memory stays bounded by the longest
single text.  White space is ``[\\x20\\x09-\\x0D]``; folding lower-cases A-Z only.  Equal byte strings have
equal 64-bit hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_IDENTITY = np.arange(256, dtype=np.uint8)
FOLDED = _IDENTITY.copy()
FOLDED[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < length:
        factors = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@dataclass
class Slice:
    """Consecutive texts of a batch: ``data[starts[i]:ends[i]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def sums(self, marks: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        return total[self.ends] - total[self.starts]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes; a run never crosses from one text into the next."""
        cut = np.zeros(len(inside) + 1, bool)
        cut[self.starts] = True
        cut[self.ends] = True
        before = np.concatenate([[False], inside[:-1]])
        after = np.concatenate([inside[1:], [False]])
        return np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """Hashes of the byte ranges."""
        n = len(self.data)
        codes = _BYTE_CODES[FOLDED[self.data] if fold else self.data]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _power_table(_BASE, n), dtype=np.uint64)])
        return mix((total[ends] - total[starts]) * _power_table(_INVERSE, n + 1)[starts])


def slices(column: pa.Array) -> Iterator[Slice]:
    """The texts of a string column in slices; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(column))
        base = offsets[first]
        yield Slice(first, data[base:offsets[last]], offsets[first:last] - base, offsets[first + 1:last + 1] - base)
        first = last


def window_hashes(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and the index of each run's first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:k + n]
    first = np.flatnonzero(owner[:n] == owner[width - 1:])
    return mix(total[first]), first
