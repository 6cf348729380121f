"""Texts as byte arrays: words, hashes and row blocks for operators that work on Arrow batches with numpy.

Words are maximal runs of bytes outside a separator set; with the default set
these are the runs matched by ``[^\\x20\\x09-\\x0D]+``. All hashes are fixed
functions of the bytes, so they agree between executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words of letters only: ASCII letters and every byte of a longer UTF-8 sequence.
NOT_LETTERS = np.array([not (65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, direction: str = "up") -> np.ndarray:
    """The first ``n`` powers modulo 2**64 of the hash base, or of its inverse."""
    if len(_powers[direction]) < n:
        base = _BASE if direction == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, 1 << 21), base, np.uint64)
        steps[0] = 1
        _powers[direction] = np.cumprod(steps, dtype=np.uint64)
    return _powers[direction][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``h`` with ``range_hashes(h, s, e)`` a hash of what ``data`` (bytes, or 64-bit hashes of words) has from ``s`` to ``e``."""
    h = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
    np.cumsum(values * powers(len(data)), out=h[1:])
    return h


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = (prefix[end] - prefix[start]) * powers(len(prefix), "down")[start]
    return mix(sums + (end - start).astype(np.uint64))


@dataclass
class Block:
    """Some rows' texts: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Block]:
    """The column's texts (nulls as empty) in blocks of about ``max_bytes``; a longer text is a block of its own."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a block in order; those of row ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(block: Block, separators: np.ndarray = WHITE_SPACE) -> Words:
    n = len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[block.data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    inner = block.offsets[(block.offsets > 0) & (block.offsets < n)]
    before[inner] = False
    after[inner - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(start, end, np.searchsorted(start, block.offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` neighbouring word hashes; one item for each full window."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(0xA24BAED4963EE407) + hashes[k : k + n])
    return total


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct windows of ``size`` words of one text, sorted; a shorter text is one window as a whole."""
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes
