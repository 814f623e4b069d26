"""Whole texts as byte arrays: splitting and hashing words without a Python object each.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The helpers here find the
words of all texts in such a buffer at once and hash them with NumPy, which is what the
document operators of this package share. Words are maximal runs of characters other than
space, tab, line feed, vertical tab, form feed and carriage return; none of these bytes
occurs inside a multi-byte UTF-8 character, so working on bytes is exact. Null texts count
as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15                      # base of the positional hash
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Block:
    """Consecutive texts of a batch: rows ``first..first+n`` as one byte array."""

    first: int
    data: np.ndarray       # uint8
    offsets: np.ndarray    # int64, n + 1 values

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """All words of a block in text order; those of text i are ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    hash: np.ndarray


def text_blocks(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[Block]:
    """Cut a string column into blocks of about ``max_bytes`` (a longer text is one block),
    so that the arrays computed from a block stay small whatever the batch holds."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    _, raw_offsets, raw = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield Block(lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can serve as a random choice."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """64-bit hashes of spans of one byte array, equal for equal strings.

    ``second`` gives an independent hash; with both, strings have a 128-bit key.
    """

    def __init__(self, data: np.ndarray, second: bool = False):
        n = len(data) + 1
        if len(_powers[0]) < n:
            for i, base in enumerate((_ODD, _ODD_INVERSE)):
                steps = np.full(max(n, 1 << 16), base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps, dtype=np.uint64)
        self.total = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[int(second)][data] * _powers[0][:n - 1], out=self.total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * _powers[1][start] + (end - start).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, second: bool = False) -> np.ndarray:
    """Hashes of ``data[start:end]`` (see :class:`SpanHasher`)."""
    return SpanHasher(data, second)(start, end)


def words_of(block: Block, lower: bool = True, hashed: bool = True) -> Words:
    """Find (and hash) the words of a block; ``lower`` lower-cases A-Z first."""
    data = LOWER[block.data] if lower else block.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True                  # a word never runs into the next text
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    bounds = np.searchsorted(start, block.offsets)
    return Words(start, end, bounds, span_hashes(data, start, end) if hashed else np.zeros(0, np.uint64))


def shingle_hashes(words: Words, k: int = 5, short_texts: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words in text order, and their bounds by text.

    A text with fewer than ``k`` words (but at least one) gives its whole word sequence as
    one shingle if ``short_texts``, else none.
    """
    h, counts = words.hash, np.diff(words.bounds)
    n = max(0, len(h) - k + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(k):
        runs = runs * np.uint64(_ODD) + h[i:i + n]
    per_text = np.maximum(counts - k + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    within = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], per_text)
    values = mix(runs[within])
    short = np.flatnonzero((counts > 0) & (counts < k)) if short_texts else ()
    if len(short):
        folded = []
        for t in short:
            v = int(counts[t])
            for x in h[words.bounds[t]:words.bounds[t + 1]].tolist():
                v = (v * _ODD_INVERSE + x) % (1 << 64)
            folded.append(v)
        values = np.insert(values, bounds[short], mix(np.array(folded, np.uint64)))
        per_text[short] = 1
        bounds = np.concatenate([[0], np.cumsum(per_text)])
    return values, bounds


def distinct_sets(values: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted distinct values of each text, and how many there are."""
    sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return sets, np.array([len(s) for s in sets], np.int64)


def char_counts(data: np.ndarray, start: np.ndarray, end: np.ndarray, marked: np.ndarray | None = None) -> np.ndarray:
    """Characters (code points) in ``data[start:end]``; with ``marked`` (a table over byte
    values) the bytes it marks instead."""
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(((data & 0xC0) != 0x80) if marked is None else marked[data], out=total[1:])
    return total[end] - total[start]


def lines_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (texts split at line feeds; an empty text is one empty
    line), and the bounds of each text's lines."""
    feeds = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.offsets[:-1], feeds + 1]), kind="stable")
    end = np.sort(np.concatenate([block.offsets[1:], feeds]), kind="stable")
    counts = np.diff(np.searchsorted(feeds, block.offsets)) + 1
    return start, end, np.concatenate([[0], np.cumsum(counts)])


def strip_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans by the white space at both ends; a blank span becomes empty."""
    solid = np.flatnonzero(~SPACE[data])
    if not len(solid):
        return start, start
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end)
    some = last > first
    at = np.minimum(first, len(solid) - 1)
    return np.where(some, solid[at], start), np.where(some, solid[np.maximum(last - 1, 0)] + 1, start)


def of_text(bounds: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from the bounds by text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def repeats(values: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether the same text holds it earlier, and whether it holds it twice at all."""
    keys = mix(values ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return earlier, twice
