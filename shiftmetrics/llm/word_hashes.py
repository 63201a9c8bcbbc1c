"""Vectorised word hashing over Arrow text columns, for use inside Spark tasks.

Words are maximal runs of bytes other than space and the control characters
0x09 to 0x0D, which in UTF-8 never occur inside another character. A word's
hash depends on its bytes alone, so equal words hash alike in every task.
Texts are hashed in pieces of bounded size, so memory follows the number of
words and not the number of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once; each takes about 40 bytes of working memory.
PIECE_BYTES = 1 << 20
# Bytes of text handed out together by ``slices``.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words(NamedTuple):
    """Words of several texts in order: hash, byte span and number of words per text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    data: np.ndarray

    def firsts(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def owners(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class WordHasher:
    """Hashes the words of text columns; keeps its power tables between calls."""

    def __init__(self, lower: bool = False):
        self.lower = lower
        self._up = _powers(_BASE, 1)
        self._down = _powers(_INVERSE, 1)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)

    def __call__(self, texts: pa.Array) -> Words:
        """Words of every text; a null counts as empty."""
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
        low = int(offsets[0]) if n else 0
        size = int(offsets[-1]) - low if n else 0
        if not size:
            none = np.zeros(0, dtype=np.int64)
            return Words(none.astype(np.uint64), none, none, np.zeros(n, np.int64), none.astype(np.uint8))
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8, count=size, offset=low)
        edges = offsets - low
        if self.lower:
            data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        filled = edges[:-1][np.diff(edges) > 0]
        begins[filled] = inside[filled]
        stops[filled[1:] - 1] = inside[filled[1:] - 1]
        starts = np.flatnonzero(begins)
        ends = np.flatnonzero(stops) + 1
        counts = np.diff(np.searchsorted(starts, edges))
        return Words(self._hash(data, starts, ends), starts, ends, counts, data)

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = np.empty(len(starts), dtype=np.uint64)
        at = 0
        while at < len(starts):
            low = int(starts[at])
            to = max(at + 1, int(np.searchsorted(ends, low + PIECE_BYTES, side="right")))
            high = int(ends[to - 1])
            self._grow(high - low + 1)
            sums = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * self._up[:high - low],
                      out=sums[1:])
            s, e = starts[at:to] - low, ends[at:to] - low
            out[at:to] = mix((sums[e] - sums[s]) * self._down[s] + (e - s).astype(np.uint64))
            at = to
        return out


def windows(words: Words, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words of one text, and the index of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    base = (0xD6E8FEB86659FD93 + 2 * seed) % (1 << 64) | 1
    sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    source = words.hashes if not seed else mix(words.hashes + np.uint64(seed))
    np.cumsum(source * _powers(base, len(source)), out=sums[1:])
    last = np.repeat(np.cumsum(words.counts), words.counts)[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    down = _powers(pow(base, -1, 1 << 64), n)
    return mix((sums[at + size] - sums[at]) * down[at]), at


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``SLICE_BYTES`` of text each."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to
