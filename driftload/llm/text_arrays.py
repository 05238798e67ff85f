"""Numpy views of many texts at once: words, lines and hashes of any stretch of bytes.

A word is a run of characters other than space and U+0009 to U+000D.  These
are single bytes in UTF-8, so words are found on the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SEPARATORS = b"\t\n\x0b\x0c\r "
BLOCK_BYTES = 1 << 20
#: What a dictionary entry takes besides key and value, and the size from which a result is not remembered.
_ENTRY_BYTES, _LARGE_BYTES = 100, 2000
#: Sums modulo 2**64 tell shorter stretches apart, but not all longer ones: some regular patterns have equal sums.
_SUMMED_BYTES = 512

_IS_SEPARATOR = np.isin(np.arange(256), list(SEPARATORS))
_BYTE_CODES = np.random.default_rng(20240607).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_ROW_STEP = np.uint64(0xD6E8FEB86659FD93)


class Memo(dict):
    """Results of a pure function by argument.

    When they take ``memory`` bytes they become the older half and a new half
    begins; an older result moves over when it is used again.  So memory is
    bounded and arguments that keep coming stay known.  Large ones are not kept.
    """

    def __init__(self, compute: Callable, memory: int = 64 << 20):
        super().__init__()
        self.compute, self.memory, self.used, self.older = compute, memory, 0, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.add([(key, value)])
        return value

    def add(self, results) -> None:
        for key, value in results:
            size = _ENTRY_BYTES + getsizeof(key) + getsizeof(value)
            if size > _LARGE_BYTES:
                continue
            if self.used + size > self.memory:
                self.older, self.used = dict(self), 0
                self.clear()
            self[key] = value
            self.used += size


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended as longer blocks come."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            steps = np.full(n + 1, _BASE, np.uint64)
            back = np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up, self.down


_POWERS = _Powers()


class TextBlock:
    """The UTF-8 bytes of consecutive texts.  ``offsets`` has the start of each text and the end of the last."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        inside = ~_IS_SEPARATOR[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        before[filled] = False
        after[filled[1:] - 1] = False
        self.word_starts = np.flatnonzero(inside & ~before)
        self.word_ends = np.flatnonzero(inside & ~after) + 1
        #: index of each text's first word, and the number of all words
        self.word_offsets = np.searchsorted(self.word_starts, offsets)

    def per_text(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sums of values over each text, given where each text's values start."""
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each stretch of bytes; equal stretches have equal hashes."""
        if not hasattr(self, "_sums"):
            up, _ = _POWERS.of(len(self.data))
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=self._sums[1:])
        _, down = _POWERS.of(len(self.data))
        hashes = (self._sums[ends] - self._sums[starts]) * down[starts]
        for k in np.flatnonzero(ends - starts > _SUMMED_BYTES):
            hashes[k] = xxhash.xxh64_intdigest(self.data[starts[k] : ends[k]])
        return hashes

    def code_points(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Characters in each stretch of bytes."""
        if not hasattr(self, "_points"):
            self._points = np.concatenate([[0], np.cumsum((self.data & 0xC0) != 0x80, dtype=np.int64)])
        return self._points[ends] - self._points[starts]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Consecutive blocks of about ``limit`` bytes; a longer text has a block of its own.  Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield TextBlock(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def count_words(texts: pa.Array) -> pa.Array:
    """Words of each text."""
    counts = [np.diff(block.word_offsets) for block in text_blocks(texts)]
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def repeated(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Marks hashes that occur more than once within their row."""
    keys = hashes + rows.astype(np.uint64) * _ROW_STEP
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys
