"""Finding benchmark items inside documents.

A test item of twenty words inside a document of twenty thousand has next to no Jaccard
similarity with it, so MinHash of whole documents cannot find it. Items are therefore
grouped by size (powers of two), and for each size a document is searched in overlapping
windows of twice that length: a window that holds an item resembles it closely, whatever
the length of the document. Items whose minimum hash equals a window's in any of ``HASHES``
functions are candidates, and each is checked exactly: the share of its distinct word
shingles that the document contains. Items of at most ``SHORT`` shingles would fill too
little of the smallest window, so they are found by their shingles themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.textarrays import distinct_sets, of_text, shingle_hashes, text_blocks, words_of

HASHES = 48     # an item filling a fifth of a window is missed once in 45,000 times
FACTORS = np.random.default_rng(48).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHORT = 4       # shingles of an item that is looked up without windows
MATCHES = "array<struct<item_id: bigint, n_shingles: int, n_shared: int>>"


@dataclass
class ItemIndex:
    """Items of a size class: ``level`` (sizes up to ``2**level``), and for each hash function
    the sorted minima with the items they belong to."""

    level: int
    minima: np.ndarray
    items: np.ndarray


def _index(sets: list[np.ndarray]) -> list[ItemIndex]:
    levels = np.array([max(3, int(np.ceil(np.log2(len(s))))) if len(s) > SHORT else -1 for s in sets])
    found = []
    for level in sorted(set(levels[levels > 0].tolist())):
        members = np.flatnonzero(levels == level)
        minima = np.array([[(sets[i] * f).min() for i in members] for f in FACTORS])
        order = np.argsort(minima, axis=1, kind="stable")
        found.append(ItemIndex(level, np.take_along_axis(minima, order, 1), members[order]))
    return found


def _short_items(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles of short items, and the items they belong to.

    A text that contains ``need`` of an item's ``n`` shingles holds at least one of any
    ``n - need + 1``, so these are enough to find every such text.
    """
    keys = [(shingle, i) for i, s in enumerate(sets) if 0 < len(s) <= SHORT
            for shingle in s[:len(s) - max(1, -(-percent * len(s) // 100)) + 1].tolist()]
    keys.sort()
    return np.array([k for k, _ in keys], np.uint64), np.array([i for _, i in keys], np.int64)


def _holders(values: np.ndarray, bounds: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> set[tuple[int, int]]:
    """Pairs of text and short item where the text holds one of the item's looked-up shingles."""
    shingles, items = short
    if not len(values) or not len(shingles):
        return set()
    lo, hi = np.searchsorted(shingles, values), np.searchsorted(shingles, values, "right")
    at = np.flatnonzero(hi > lo)
    text = np.searchsorted(bounds, at, "right") - 1
    return {(t, int(i)) for t, a in zip(text.tolist(), at.tolist()) for i in items[lo[a]:hi[a]]}


def _segments(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the values of each text into segments of ``length``, and give the segments' bounds.

    Row ``i`` holds the position of every segment's ``i``-th value, so that minima over all
    segments are taken row by row. A segment never runs into the next text: where its text
    ends early, its last value comes again.
    """
    counts = -(-np.diff(bounds) // length)
    new = np.concatenate([[0], np.cumsum(counts)])
    start = np.repeat(bounds[:-1] - new[:-1] * length, counts) + np.arange(new[-1]) * length
    return np.minimum(start + np.arange(length)[:, None], np.repeat(bounds[1:] - 1, counts)), new


def _candidates(values: np.ndarray, bounds: np.ndarray, indexes: list[ItemIndex]) -> set[tuple[int, int]]:
    """Pairs of text and item that share a minimum hash in some window."""
    found: set[tuple[int, int]] = set()
    if not len(values) or not indexes:
        return found
    at, bounds = _segments(bounds, 8)
    columns, level = values[at], 3
    minima = np.empty((HASHES, at.shape[1]), np.uint64)
    for factor, row in zip(FACTORS, minima):
        (columns * factor).min(axis=0, out=row)
    for index in indexes:
        while level < index.level:
            (first, second), bounds = _segments(bounds, 2)
            minima = np.minimum(minima[:, first], minima[:, second])
            level += 1
        text = of_text(bounds)
        windows = minima.copy()
        np.minimum(minima[:, :-1], minima[:, 1:], out=windows[:, :-1], where=text[1:] == text[:-1])
        for row, known, items in zip(windows, index.minima, index.items):
            hits = np.flatnonzero(pc.is_in(pa.array(row), value_set=pa.array(known)))
            lo, hi = np.searchsorted(known, row[hits]), np.searchsorted(known, row[hits], "right")
            for t, a, b in zip(text[hits].tolist(), lo.tolist(), hi.tolist()):
                found.update((t, i) for i in items[a:b].tolist())
    return found


def _matcher(ids: list[int], sets: list[np.ndarray], percent: int):
    indexes, short = _index(sets), _short_items(sets, percent)

    def match(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for block in text_blocks(texts):
            values, bounds = shingle_hashes(words_of(block), 5, short_texts=False)
            whole: dict[int, np.ndarray] = {}
            for text, item in sorted(_candidates(values, bounds, indexes) | _holders(values, bounds, short)):
                if text not in whole:
                    whole[text] = np.unique(values[bounds[text]:bounds[text + 1]])
                wanted, have = sets[item], whole[text]
                shared = int((have[np.minimum(np.searchsorted(have, wanted), len(have) - 1)] == wanted).sum())
                if 100 * shared >= percent * len(wanted):
                    out[block.first + text].append({"item_id": ids[item], "n_shingles": len(wanted), "n_shared": shared})
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("n_shingles", pa.int32()), ("n_shared", pa.int32())]))
        return pa.array(out, kind)

    return F.arrow_udf(match, MATCHES).asNondeterministic()


def contained_items(text: Column | str, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
                    percent: int = 80, block_items: int = 20_000) -> Column:
    """An array of the ``items`` of which ``text`` contains at least ``percent`` per cent.

    Contained means the share of an item's distinct five-word shingles (A-Z lower-cased)
    found anywhere in the text. Each entry has ``item_id``, ``n_shingles`` and ``n_shared``.
    Items of fewer than five words, null texts among them, have no shingle and never match;
    items with a null id are found under a null id, repeated ones each. The items are sent
    to the tasks in blocks of about ``block_items``, however many there are.
    """
    items = items.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(item_text).alias("text"))
    blocks = max(1, -(-items.count() // block_items))
    found = []
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        sets: list[np.ndarray] = []
        for block in text_blocks(pa.array([r.text for r in rows], pa.string())):
            sets += distinct_sets(*shingle_hashes(words_of(block), 5, short_texts=False))[0]
        found.append(_matcher([r.item_id for r in rows], sets, percent)(text))
    return F.concat(*found) if len(found) > 1 else found[0]


def find_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_shared`` for every document and item it contains.

    Documents that contain none have no row; null and empty texts contain none.
    """
    matches = docs.select(F.col(doc_id).alias("doc_id"), contained_items(F.col(text), items, percent=percent).alias("found"))
    return matches.select("doc_id", F.explode("found").alias("m")).select("doc_id", "m.*")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that contain none of ``items``, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    searched = docs.select(row, contained_items(F.col(f"`{text}`"), items, percent=percent).alias("found"))
    return searched.where(F.size("found") == 0).select("row.*")
