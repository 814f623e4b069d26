"""Scoring texts with a hierarchical Pitman-Yor language model of the whole corpus.

The probability of a word depends on the last *frequent* word before it: one that makes up at
least a 4,096th of the words, so there are at most 4,096 such contexts however large the corpus
is. All contexts share one kitchen (see :mod:`ridgeline.llm.seating`), which knows every word.

Pairs of two frequent words fit into one bounded table. All other words are dealt out to shards by
hash; a shard gets every occurrence of its words, packed by the groups of documents they come
from. It seats them, and later sends back one sum per document. Shards agree on the totals of
the contexts between two passes. No key is hot: a word in a shard makes up less than a 4,096th.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.seating import Rules, Shard, Totals, discount_of, probabilities, sample_seats
from ridgeline.llm.textarrays import of_text, text_blocks, words_of
from ridgeline.session import checkpoint

END = 0                        # the hash that stands for the end of a text; as a frequent word, number 0
GROUP_WORDS = 2_000_000        # words packed together
SHARD_WORDS = 2_000_000        # words whose rarer ones make a shard, on average
BASE = 0.1                     # added to counts in the base score

PACKED = "shard int, texts bigint, words binary, runs binary, contexts binary, places binary"
SHARD = "shard int, n_words int, word binary, context binary, customers binary, uses binary, places binary, texts binary, sizes binary"
SUMS = "texts bigint, places binary, known binary, base binary, score binary"
SCORES = "doc_id bigint, learnt boolean, n_tokens bigint, n_known bigint, base_sum double, score double"


def _zip(values: np.ndarray, kind) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(values, kind).tobytes(), codec="zstd", asbytes=True)


def _unzip(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little") * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), kind)


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n, total`` from ``doc_id, text, learn``: how often the texts to learn from hold each
    word (by hash). The row of ``END`` counts these texts, and has the words of all texts as total."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column(2).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                words, use = words_of(block), learn[block.first:block.first + block.n]
                found, n = np.unique(words.hash[use[of_text(words.bounds)]], return_counts=True)
                total = np.zeros(len(found) + 1, np.int64)
                total[-1] = len(words.hash)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(found, np.uint64(END)).view(np.int64)),
                                                  pa.array(np.append(n, use.sum()).astype(np.int64)), pa.array(total)], ["word", "n", "total"])

    return texts.mapInArrow(run, "word bigint, n bigint, total bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def _pack(texts: DataFrame, frequent: np.ndarray, shards: int) -> DataFrame:
    """Groups of documents in packed form, from ``doc_id, text, learn``.

    Rows with a shard hold the group's words for it: distinct hashes, how often each occurs, and
    the context and document (twice its number, plus 1 to learn) of every occurrence. The row with shard -1 describes the documents:
    ids, flags (1: learn, 2: has an id), numbers of words, and all frequent words in order, with
    a 0 at the end of each text.
    """
    edges = np.array([((i << 64) // shards) for i in range(shards)], np.uint64)

    def flush(group: int, parts: list) -> list[tuple]:
        ids, flags, n_words, heads, rare, context, text = map(np.concatenate, zip(*parts))
        rows = [(-1, group, _zip(ids, np.int64), _zip(flags, np.uint8), _zip(heads, np.uint16), _zip(n_words, np.int64))]
        order = np.argsort(rare, kind="stable")
        rare, context, place = rare[order], context[order], (2 * text + (flags & 1)[text])[order]
        first = np.flatnonzero(np.append(True, rare[1:] != rare[:-1])) if len(rare) else np.zeros(0, np.int64)
        runs = np.diff(np.append(first, len(rare)))
        shard = np.searchsorted(edges, rare[first], "right") - 1
        start = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else np.zeros(0, np.int64)
        for a, b in zip(start, np.append(start[1:], len(first))):
            lo, hi = first[a], first[b] if b < len(first) else len(rare)
            rows.append((int(shard[a]), group, _zip(rare[first[a:b]], np.uint64), _zip(runs[a:b], np.uint32),
                         _zip(context[lo:hi], np.uint16), _zip(place[lo:hi], np.uint32)))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, learn = batch.column(0), batch.column(2).to_numpy(zero_copy_only=False)
            flags = learn + 2 * ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8)
            ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
            parts, texts, size = [], 0, 0
            for block in text_blocks(batch.column(1)):
                words = words_of(block)
                at, n = np.searchsorted(frequent, words.hash), len(words.hash)
                known = frequent[np.minimum(at, len(frequent) - 1)] == words.hash if len(frequent) else np.zeros(n, bool)
                head, of = np.where(known, at + 1, 0), of_text(words.bounds)
                last = np.maximum.accumulate(np.where(known, np.arange(n), -1))
                rare = np.flatnonzero(~known)
                context = np.where(last[rare] >= words.bounds[of[rare]], head[last[rare]], 0)
                heads = np.insert(head[known], np.searchsorted(np.flatnonzero(known), words.bounds[1:]), 0)
                rows = slice(block.first, block.first + block.n)
                parts.append((ids[rows], flags[rows], np.diff(words.bounds), heads, words.hash[rare], context, of[rare] + texts))
                texts, size = texts + block.n, size + n
                if size >= GROUP_WORDS:
                    yield _rows(PACKED, flush(group, parts))
                    group, parts, texts, size = group + 1, [], 0, 0
            if parts:
                yield _rows(PACKED, flush(group, parts))
                group += 1

    return texts.mapInArrow(run, PACKED)


def _merge(table: pa.Table) -> pa.Table:
    """One shard from its packed rows: distinct pairs of word and context with their customers,
    and, pair by pair, the documents that use them."""
    rows = sorted(table.to_pylist(), key=lambda row: row["texts"])
    word = np.concatenate([np.repeat(_unzip(r["words"], np.uint64), _unzip(r["runs"], np.uint32)) for r in rows])
    context = np.concatenate([_unzip(r["contexts"], np.uint16) for r in rows])
    places = [_unzip(r["places"], np.uint32) for r in rows]
    sizes = np.array([int(p.max()) // 2 + 1 for p in places])
    place = np.concatenate([(p >> 1) + first for p, first in zip(places, np.cumsum(sizes) - sizes)])
    learn = np.concatenate(places) & 1
    known, number = np.unique(word, return_inverse=True)
    key = number << 16 | context
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return pa.Table.from_batches([_rows(SHARD, [(
        rows[0]["shard"], len(known), _zip(key[first] >> 16, np.uint32), _zip(key[first] & 0xFFFF, np.uint16),
        _zip(np.add.reduceat(learn[order], first, dtype=np.int64), np.int64), _zip(np.diff(np.append(first, len(key))), np.int64),
        _zip(place[order], np.int64), _zip(np.array([r["texts"] for r in rows]), np.int64), _zip(sizes, np.int64))])])


def _shard(row: dict) -> Shard:
    return Shard(_unzip(row["word"], np.uint32), _unzip(row["context"], np.uint16), _unzip(row["customers"], np.int64), row["n_words"])


def _frequent_pairs(documents: DataFrame, n: int) -> Shard:
    """All pairs of two frequent words (or of one and an end), from the rows that describe documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                word = _unzip(row["contexts"], np.uint16).astype(np.int64)
                of = np.cumsum(word == 0) - (word == 0)
                pairs, at = np.unique(word << 16 | np.append(0, word[:-1]), return_inverse=True)
                learn = np.bincount(at, _unzip(row["runs"], np.uint8)[of] & 1, len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(learn)], ["pair", "n"])

    found = documents.mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).orderBy("pair").toPandas()
    pairs = found["pair"].to_numpy(np.int64)
    return Shard(pairs >> 16, pairs & 0xFFFF, found["n"].to_numpy(np.int64), n)


def _total(shards: DataFrame, frequent: Shard, measure) -> np.ndarray:
    """The sum of ``measure(shard, seed)``, an array of bounded size, over all shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for row in batch.to_pylist():
                total = total + measure(_shard(row), row["shard"] + 1)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(np.float64))], ["i", "value"])

    total = measure(frequent, 0).astype(np.float64)
    columns = ["shard", "n_words", "word", "context", "customers"]
    for row in shards.select(*columns).mapInArrow(run, "i bigint, value double").groupBy("i").agg(F.sum("value").alias("value")).collect():
        total[row.i] += row.value
    return total


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", max_contexts: int = 4096) -> DataFrame:
    """Log10 probabilities of all texts, learnt from the rows where ``learn`` is true.

    Returns per row ``doc_id, learnt, n_tokens, n_known, base_score, score`` and ``train_tokens``.
    Tokens are the words of a text, A-Z in lower case, and its end; ``n_known`` counts those that
    the texts learnt from hold. ``base_score`` is the same for single words with 0.1 added to
    each count. Null and empty texts consist of their end. Rows without an id are scored like
    others. With nothing to learn from, every text scores 0. An empty table gives no rows.
    ``max_contexts`` (at most 65,000) bounds the number of frequent words.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    words = checkpoint(count_words(texts), "lm_words")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("known"), F.coalesce(F.sum("total"), F.lit(0)).alias("total")).first()
    often = words.where((F.col("word") != END) & (F.col("n") * max_contexts >= size.n) & (F.col("n") > 0)).toPandas()
    often = often.assign(hash=often["word"].to_numpy(np.int64).view(np.uint64)).sort_values("hash")
    frequent, n = often["hash"].to_numpy(np.uint64), len(often) + 1
    ends = words.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    counts = np.append(ends, often["n"].to_numpy(np.int64))

    packed = checkpoint(_pack(texts, frequent, 1 + size.total // SHARD_WORDS), "lm_packed")
    documents = packed.where("shard < 0")
    shards = checkpoint(packed.where("shard >= 0").groupBy("shard").applyInArrow(_merge, SHARD), "lm_shards")
    pairs = _frequent_pairs(documents, n)

    def describe(shard: Shard, _: int) -> np.ndarray:
        seen = shard.customers > 0
        orders = np.bincount(shard.word, seen, shard.n_words)
        return np.concatenate([np.bincount(shard.context, seen, n), np.bincount(shard.context, shard.customers, n),
                               [seen.sum(), (orders > 0).sum()], [(c == i).sum() for c in (shard.customers, orders) for i in (1, 2)]])

    about = _total(shards, pairs, describe)
    rules = Rules(discount_of(*about[-4:-2]), discount_of(*about[-2:]), about[n:2 * n], size.known + 1)
    start = Totals(about[:n], about[2 * n], about[2 * n + 1])

    def seated(shard: Shard, seed: int) -> np.ndarray:
        return np.concatenate([np.append(np.bincount(shard.context, tables, n), [tables.sum(), dishes.sum()])
                               for tables, dishes in sample_seats(shard, start, rules, seed)])

    totals = [Totals(t[:n], t[n], t[n + 1]) for t in _total(shards, pairs, seated).reshape(-1, n + 2)]

    def log_probabilities(shard: Shard, seed: int) -> np.ndarray:
        return np.log10(probabilities(shard, sample_seats(shard, start, rules, seed), totals, rules))

    sums = _shard_sums(shards, log_probabilities)
    table = np.zeros((n, n), np.float32)
    table[pairs.context, pairs.word] = log_probabilities(pairs, 0)
    scores = _document_scores(documents, sums, table, counts)
    return scores.select("doc_id", "learnt", "n_tokens", "n_known", F.lit(size.n).cast("bigint").alias("train_tokens"),
                         (F.col("base_sum") - F.col("n_tokens") * float(np.log10(size.n + BASE * (size.known + 1)))).alias("base_score"), "score")


def _shard_sums(shards: DataFrame, log_probabilities) -> DataFrame:
    """What a shard's words add to the scores of each document, packed by group of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, uses = _shard(row), _unzip(row["uses"], np.int64)
                count = np.bincount(shard.word, shard.customers, shard.n_words)[shard.word]
                place, at = np.unique(_unzip(row["places"], np.int64), return_inverse=True)
                known, base, score = (np.bincount(at, np.repeat(values, uses), len(place)) for values in (
                    count > 0, np.log10(count + BASE), log_probabilities(shard, row["shard"] + 1)))
                sizes = _unzip(row["sizes"], np.int64)
                first = np.cumsum(sizes) - sizes
                cuts = np.append(np.searchsorted(place, first), len(place))
                yield _rows(SUMS, [(int(texts), _zip(place[a:b] - start, np.uint32), _zip(known[a:b], np.uint32),
                                    _zip(base[a:b], np.float64), _zip(score[a:b], np.float32))
                                   for texts, start, a, b in zip(_unzip(row["texts"], np.int64), first, cuts[:-1], cuts[1:])])

    return shards.mapInArrow(run, SUMS)


def _document_scores(documents: DataFrame, sums: DataFrame, table: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Each document's own frequent words, looked up in ``table``, plus the sums of all shards."""
    def finish(groups: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        for row in groups.to_pylist():
            ids, flags, n_words = (_unzip(row[c], kind) for c, kind in (("words", np.int64), ("runs", np.uint8), ("places", np.int64)))
            word = _unzip(row["contexts"], np.uint16).astype(np.int64)
            first = np.append(0, np.flatnonzero(word == 0)[:-1] + 1)
            values = [counts[word] > 0, np.log10(counts[word] + BASE), table[np.append(0, word[:-1]), word].astype(np.float64)]
            known, base, score = (np.add.reduceat(v, first, dtype=np.float64) for v in values)
            for other in found.to_pylist():
                place = _unzip(other["places"], np.uint32)
                known[place] += _unzip(other["known"], np.uint32)
                base[place] += _unzip(other["base"], np.float64)
                score[place] += _unzip(other["score"], np.float32)
            out.append(pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=flags < 2), pa.array(flags & 1 == 1), pa.array(n_words + 1), pa.array(known.astype(np.int64)),
                 pa.array(base), pa.array(score)], ["doc_id", "learnt", "n_tokens", "n_known", "base_sum", "score"]))
        return pa.Table.from_batches(out, out[0].schema if out else _rows(SCORES, []).schema)

    return documents.groupBy("texts").cogroup(sums.groupBy("texts")).applyInArrow(finish, SCORES)
