"""Words and strings of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than the six ASCII white-space
characters. Words and longer strings are named by 64-bit polynomial hashes.
Texts are handled in blocks, so that memory follows the block and the
longest single text, never the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90),
                 np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES[LOWER]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the ``n + 1`` offsets between them; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text is alone in its range."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                word_bytes: np.ndarray = ~SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``word_bytes``, and where each text's runs begin among them."""
    inside = word_bytes[data]
    filled = offsets[:-1] < offsets[1:]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][filled]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = offsets[1:][filled] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64."""
    out = np.full(n + 1, base % 2**64, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hasher:
    """Hashes of byte ranges, by prefix sums of a polynomial modulo 2**64."""

    def __init__(self, values: np.ndarray = BYTE_VALUES):
        self.values = values
        self.up = self.down = np.empty(0, np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            self.up = powers(len(data))
            self.down = powers(len(data), pow(BASE, -1, 2**64))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=sums[1:])
        return sums

    def ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each ``data[start:end]``; starts and ends ascend."""
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            origin = starts[at]
            to = max(int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")), at + 1)
            sums = self.prefix(data[origin:ends[to - 1]])
            a, b = starts[at:to] - origin, ends[at:to] - origin
            out[at:to] = (sums[b] - sums[a]) * self.down[a] + (b - a).astype(np.uint64)
            at = to
        return mixed(out)

    def windows(self, data: np.ndarray, width: int) -> np.ndarray:
        """One hash for each string of ``width`` bytes, by its start."""
        count = len(data) - width + 1
        out = np.empty(max(count, 0), np.uint64)
        for at in range(0, count, BLOCK_BYTES):
            to = min(at + BLOCK_BYTES, count)
            sums = self.prefix(data[at:to + width - 1])
            out[at:to] = (sums[width:] - sums[:-width]) * self.down[:to - at]
        return out


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, given the words' hashes; fewer words make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    h = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        h = h * np.uint64(BASE) + words[k:len(words) - size + 1 + k]
    return mixed(h)
