"""Hashed word shingles of whole texts, computed with numpy over Arrow string buffers.

A word is a run of bytes other than space and 0x09-0x0D, with A-Z lower-cased. Every word gets a
64-bit polynomial hash taken from one running sum over the bytes, so the cost per character is a few
array operations and no Python string is made. A shingle is the hash of `size` consecutive words; a
text with fewer words is one shingle of all its words, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; bounds the size of the temporary arrays.
SLICE_BYTES = 1 << 20


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of the splitmix64 generator)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_JOIN = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.arange(256)
_CODES[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = mix64((_CODES.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


class ShingleHasher:
    """Turns Arrow string arrays into sorted arrays of distinct shingle hashes, one per text."""

    def __init__(self, size: int = 5):
        self.size = size
        self._up = _powers(_BASE, SLICE_BYTES)
        self._down = _powers(_INVERSE, SLICE_BYTES)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The distinct shingle hashes of each text, ascending; empty for null and wordless texts."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
            yield from self._slice(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last

    def word_hashes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of some texts laid end to end, and where each text's words begin."""
        if len(data) > len(self._up):
            self._up, self._down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        inside = ~_SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | cut[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | cut[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self._up[: len(data)], out=sums[1:])
        hashes = mix64((sums[ends] - sums[starts]) * self._down[starts])
        return hashes, np.searchsorted(starts, offsets)

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        words, at = self.word_hashes(data, offsets)
        k = self.size
        rolled = words.copy()
        for j in range(1, k):
            rolled[: len(words) - j] = rolled[: len(words) - j] * _JOIN + words[j:]
        rolled = mix64(rolled)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= k:
                yield np.unique(rolled[a : b - k + 1])
            elif b > a:
                whole = np.array([b - a], dtype=np.uint64)
                for i in range(a, b):
                    whole = mix64(whole * _JOIN + words[i : i + 1])
                yield whole
            else:
                yield np.zeros(0, dtype=np.uint64)
