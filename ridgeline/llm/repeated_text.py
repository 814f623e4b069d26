"""Removing every byte of a passage that an earlier text already holds.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same one. This is what a suffix array of the
corpus would show, built here without sorting a suffix for every byte:

1. Every string of ``LENGTH`` bytes has one anchor, the ``SEED``-byte substring in it with the
   smallest hash. Equal strings have equal anchors, and neighbouring strings mostly share
   theirs, so one suffix in some 35 stands for all.
2. A first pass finds the anchors that occur more than once; texts without any are done.
3. The suffixes at those anchors are sorted in each task, front-coded and dealt out by anchor.
   Runs are merged by their common prefixes (see :mod:`suffix_merge`), which brings together
   all places of an anchor. There, all strings of an anchor are compared, and all but the
   earliest of equal ones are marked. Places with equal surroundings are settled before the
   exchange, so a passage in many documents is sent once for each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.suffix_merge import decode, front_code, merge_runs
from ridgeline.llm.textarrays import Block, SpanHasher, mix, text_blocks
from ridgeline.session import checkpoint, shuffle_partitions

LENGTH, SEED = 100, 32
SPAN = LENGTH - SEED + 1          # places of a seed in a string
FILTER_BITS = 28                  # bits of the table of repeated anchors (32 MB)
RUN_ROWS = 300_000                # suffixes sorted at once in a task
PIECE = 1 << 22                   # longest part of a text looked at in one go


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings in some texts: place, first and last start of the strings they
    stand for, hash, and text."""
    n = len(data) - LENGTH + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none.view(np.uint64), none
    place = np.arange(n + SPAN - 1)
    hashes = SpanHasher(data)(place, place + SEED)
    low = np.uint64((1 << 24) - 1)
    smallest = (hashes & ~low) | place.astype(np.uint64)         # of equal hashes the leftmost
    width = 1
    while 2 * width <= SPAN:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[:n], smallest[SPAN - width:][:n])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(text[:n] == text[LENGTH - 1:])        # strings inside one text
    if not len(start):
        return none, none, none, none.view(np.uint64), none
    anchor = (smallest[start] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[start[1:]] != text[start[:-1]])]))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    return anchor[new], first, last, hashes[anchor[new]], text[first]


def _pieces(texts: pa.Array) -> Iterator[tuple[Block, int]]:
    """Blocks of texts with the place of their first byte in its text; a very long text comes in
    parts that overlap, so that each of its strings lies in exactly one."""
    for block in text_blocks(texts, 1 << 20):
        for at in range(0, max(1, len(block.data) - LENGTH + 1), PIECE) if block.n == 1 else (0,):
            data = block.data[at:at + PIECE + LENGTH - 1] if block.n == 1 else block.data
            yield Block(block.first, data, np.array([0, len(data)]) if block.n == 1 else block.offsets), at


def repeated_anchors(docs: DataFrame, parts: int) -> np.ndarray:
    """Bits by anchor hash, set for all anchors that occur more than once.

    Different anchors may share a bit. That costs time, never results; at 32 MB the table
    tells apart some hundred million anchors.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_anchors(b.data, b.offsets)[3] for b, _ in _pieces(batch.column(0))]
            values, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            values = np.repeat(values, np.minimum(counts, 2))
            cuts = np.searchsorted((values >> np.uint64(64 - FILTER_BITS)).astype(np.int64), edges)
            rows = [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(rows, pa.binary())], ["part", "data"])

    def mark(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.sort(np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for b in batches for v in b.column("data")]))
        twice = (values[1:][values[1:] == values[:-1]] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        part = key[0].as_py()
        bits = np.zeros(edges[part + 1] - edges[part], bool)
        bits[twice - edges[part]] = True
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "data"])

    edges = np.linspace(0, 1 << (FILTER_BITS - 3), parts + 1).astype(np.int64) * 8      # whole bytes for each part
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    schema = "part int, data binary"
    for row in docs.select("text").mapInArrow(gather, schema).groupBy("part").applyInArrow(mark, schema).collect():
        table[edges[row.part] // 8:edges[row.part + 1] // 8] = np.frombuffer(row.data, np.uint8)
    return table


def _windows(data: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of ``count`` successive strings from each ``first``, and the item each belongs to."""
    item = np.repeat(np.arange(len(first)), count)
    return np.arange(len(item)) + np.repeat(first - (np.cumsum(count) - count), count), item


def _joined(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans of the same document that touch or overlap."""
    order = np.lexsort((end, start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    new = np.concatenate([[True], (doc[1:] != doc[:-1])])
    group = np.cumsum(new) - 1
    reach = np.maximum.accumulate(end + group * (1 << 40)) - group * (1 << 40)
    new[1:] |= start[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return doc[at], start[at], reach[np.append(at[1:], len(doc)) - 1]


def _pack(data: bytes) -> bytes:
    """Bytes compressed for the exchange, after their length."""
    return len(data).to_bytes(8, "big") + pa.Codec("zstd", compression_level=7).compress(data, asbytes=True)


def _unpack(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "big"), codec="zstd", asbytes=True)


def _run_rows(rows: list[tuple], parts: int) -> pa.RecordBatch:
    """Settle equal surroundings in a task's suffixes, and cut the rest into front-coded runs."""
    doc, place, first, last, seed, around, right, left = (np.concatenate(c) for c in zip(*rows))
    order = np.lexsort((first, doc))
    _, earliest, which = np.unique(around[order], return_index=True, return_inverse=True)
    again = np.ones(len(doc), bool)
    again[order[earliest]] = False
    holder = np.empty(len(doc), np.int64)
    holder[order] = order[earliest][which]
    later = (doc != doc[holder]) | (first != first[holder])      # not the same place of a row read twice
    known = _joined(doc[later], first[later], last[later] + LENGTH)
    size = last + LENGTH - place
    part = (mix(seed) % np.uint64(parts)).astype(np.int64)
    keep = np.flatnonzero(~again)
    keep = keep[np.argsort(np.ascontiguousarray(right[keep]).view(f"S{LENGTH}").ravel(), kind="stable")]
    keep = keep[np.argsort(part[keep], kind="stable")]
    cuts = np.searchsorted(part[keep], np.arange(parts + 1))
    out: dict[str, list] = {c: [] for c in RUN_COLUMNS}
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        rows_of = keep[cuts[p]:cuts[p + 1]]
        shared, more, rest = front_code(right[rows_of], size[rows_of])
        before = (place - first)[rows_of]
        lefts = left[rows_of][np.arange(SPAN - 1) < before[:, None]]
        for name, value in zip(RUN_COLUMNS, (p, shared.tobytes(), more.tobytes(), rest, before.astype(np.uint8).tobytes(),
                                             lefts.tobytes(), doc[rows_of].tobytes(), first[rows_of].tobytes(), None)):
            out[name].append(_pack(value) if isinstance(value, bytes) else value)
    if len(known[0]):
        for name in RUN_COLUMNS:
            out[name].append(int(doc[0]) % parts if name == "part" else np.stack(known).tobytes() if name == "known" else None)
    return pa.RecordBatch.from_arrays([pa.array(out[c], pa.int32() if c == "part" else pa.binary()) for c in RUN_COLUMNS], RUN_COLUMNS)


RUN_COLUMNS = ["part", "shared", "more", "rest", "before", "lefts", "docs", "firsts", "known"]


def _sorter(repeated: np.ndarray, parts: int):
    """Sorted front-coded runs of the suffixes at repeated anchors of a task's texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block, shift in _pieces(batch.column(1)):
                place, first, last, seed, text = _anchors(block.data, block.offsets)
                slot = (seed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                some = np.flatnonzero(repeated[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
                if not len(some):
                    continue
                place, first, last, seed, text = place[some], first[some], last[some], seed[some], text[some]
                columns = np.arange(LENGTH)
                right = block.data[np.minimum(place[:, None] + columns, len(block.data) - 1)]
                right[columns >= (last + LENGTH - place)[:, None]] = 0
                left = block.data[np.minimum(first[:, None] + columns[:SPAN - 1], len(block.data) - 1)]
                around = mix(SpanHasher(block.data)(first, last + LENGTH) + (place - first).astype(np.uint64))
                start = first - block.offsets[text] + shift
                rows.append((ids[block.first + text].astype(np.int64), start + place - first, start, start + last - first,
                             seed, around, right, left))
                held += len(some)
                if held >= RUN_ROWS:
                    yield _run_rows(rows, parts)
                    rows, held = [], 0
        if rows:
            yield _run_rows(rows, parts)
    return run


def _merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of a part and mark all but the earliest of equal strings."""
    found: list[np.ndarray] = []
    runs, surroundings, docs, firsts = [], [], [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["known"] is not None:
                found.append(np.frombuffer(row["known"], np.int64).reshape(3, -1))
                continue
            row = {name: _unpack(value) for name, value in row.items() if isinstance(value, bytes)}
            shared, before = np.frombuffer(row["shared"], np.uint8), np.frombuffer(row["before"], np.uint8).astype(np.int64)
            rights = decode(shared, np.frombuffer(row["more"], np.uint8), row["rest"])
            ends = np.cumsum(before).tolist()
            runs.append((rights, shared.tolist()))
            surroundings.append([row["lefts"][e - b:e] + r for e, b, r in zip(ends, before.tolist(), rights)])
            docs.append(np.frombuffer(row["docs"], np.int64))
            firsts.append(np.frombuffer(row["firsts"], np.int64))
    place = np.cumsum([0] + [len(d) for d in docs])
    merged = np.array([(place[r] + i, shared) for r, i, shared in merge_runs(runs)], np.int64).reshape(-1, 2) if runs else np.zeros((0, 2), np.int64)
    group = np.cumsum(merged[:, 1] < SEED)                       # suffixes of one anchor share its bytes
    sizes = np.bincount(group)
    several = sizes[group] > 1
    rows, group = merged[several, 0], group[several]
    if len(rows):
        doc, first = np.concatenate(docs)[rows], np.concatenate(firsts)[rows]
        order = np.lexsort((first, doc, group))
        doc, first, group, rows = doc[order], first[order], group[order], rows[order]
        texts = [s for strings in surroundings for s in strings]
        lo = 0
        while lo < len(rows):                                    # whole anchors, some 20,000 places at a time
            hi = int(np.searchsorted(group, group[min(lo + 20_000, len(rows)) - 1], "right"))
            found.append(_later_copies([texts[r] for r in rows[lo:hi].tolist()], group[lo:hi], doc[lo:hi], first[lo:hi]))
            lo = hi
    doc, start, end = _joined(*np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 3
    yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(end)], ["doc_id", "start", "end"])


def _later_copies(texts: list[bytes], group: np.ndarray, doc: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Spans of the strings that an earlier place of the same anchor has too. Places are ordered."""
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum(lengths) - lengths
    start, item = _windows(data, begin, lengths - LENGTH + 1)
    keys = mix(SpanHasher(data)(start, start + LENGTH) + mix(group[item].astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    earliest = np.empty(len(keys), np.int64)
    earliest[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    doc, at = doc[item], first[item] + start - begin[item]
    copy = (doc != doc[earliest]) | (at != at[earliest])
    return np.stack(_joined(doc[copy], at[copy], at[copy] + LENGTH))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, starts, ends``: bytes to remove, as separate spans in order, for each document
    that has any. Rows without an id are not compared."""
    parts = 4 * shuffle_partitions(docs.sparkSession)
    known = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    runs = known.mapInArrow(_sorter(repeated_anchors(known, parts), parts),
                            ", ".join(f"{c} {'int' if c == 'part' else 'binary'}" for c in RUN_COLUMNS))
    spans = runs.groupBy("part").applyInArrow(_merge, "doc_id bigint, start bigint, end bigint")
    return checkpoint(spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("s"))
                      .select("doc_id", "s.start", "s.end").toDF("doc_id", "starts", "ends"), "repeated_spans")


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept, removed, spans = [], [], []
    for value, start, end in zip(texts.cast(pa.binary()), starts, ends):
        data = value.as_py() or b""
        if not start.is_valid:
            kept.append(data), removed.append(0), spans.append(0)
            continue
        a, b = (np.minimum(x.values.to_numpy(), len(data)) for x in (start, end))
        _, a, b = _joined(np.zeros(len(a), np.int64), a, b)
        edges = [0, *np.stack([a, b], 1).ravel().tolist(), len(data)]
        kept.append(b"".join(data[x:y] for x, y in zip(edges[::2], edges[1::2])))
        removed.append(int((b - a).sum())), spans.append(int((b > a).sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                                      ["kept", "n_removed", "n_spans"])


def remove_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, kept, n_removed, n_spans`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes that stay (a cut may fall inside a character). Null and
    empty texts stay empty, and texts under ``LENGTH`` bytes stay whole, like those of rows
    without an id. Rows that repeat an id are one document: spans found in either are cut
    from each, and equal places in them do not count as earlier.
    """
    spans = repeated_spans(docs, doc_id, text)
    cut = F.arrow_udf(_cut, "kept binary, n_removed bigint, n_spans bigint").asNondeterministic()
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).join(spans, "doc_id", "left")
    return (rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        cut("text", "starts", "ends").alias("c")).select("doc_id", "n_bytes", "c.*"))
