"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two documents link when the Jaccard similarity of their sets of ``k``-word shingles is at
least ``percent`` / 100. The join is exact and never lists the pairs of a group of copies:

1. Documents with equal sets are one node (``set_id``), so exact copies cost nothing more.
2. All shingles get one global order, rarest first, by a fixed-size table of counts taken
   over every document. Of a set of ``n`` shingles a partner must share ``a = ceil(t * n)``,
   so it shares at least ``m`` of the first ``n - a + m`` in that order, for any ``m``.
   Every document picks its own ``m``: a longer prefix costs more lookups, but asks for more
   shared shingles and so leaves fewer candidates to verify. The estimated frequencies of
   its own prefix decide where that stops paying.
3. Only documents whose prefixes share enough shingles with others go on. Those connected by
   shared prefix shingles form candidate groups; no link can cross two groups.
4. Each group is verified with whole sets in memory. A group above ``block_shingles`` is cut
   into blocks and every pair of blocks is one task, so no task holds an unbounded group. A
   set goes only to blocks with which it shares a prefix shingle, so a long chain of texts
   with common passages costs in proportion to its length. Pairs that are already connected
   are skipped; a spanning set of links comes out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.components import connected_components
from ridgeline.llm.textarrays import distinct_sets, mix, shingle_hashes, text_blocks, words_of
from ridgeline.session import checkpoint

SLOT_BITS = 20            # counters of the frequency table
PART_BITS = 16            # counters carried by one row of it
VERIFY_COST = 8.0         # cost of verifying one candidate, in lookups of one shingle


def shingle_frequencies(docs: DataFrame, text: str = "text", k: int = 5) -> np.ndarray:
    """Document counts of all shingles, added up in ``2**20`` slots by hash (8 MB at any scale)."""
    slots, part = 1 << SLOT_BITS, 1 << PART_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.uint32)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                sets, _ = distinct_sets(*shingle_hashes(words_of(block), k))
                if sets:
                    total += np.bincount(_slot(np.concatenate(sets)), minlength=slots).astype(np.uint32)
        rows = [total[i:i + part].tobytes() for i in range(0, slots, part)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())],
                                         ["part", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(part, np.int64)
        for batch in batches:
            for row in batch.column("counts"):
                total += np.frombuffer(row.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         ["part", "counts"])

    schema = "part int, counts binary"
    parts = docs.select(text).mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    out = np.zeros(slots, np.int64)
    for row in parts:
        out[row.part * part:(row.part + 1) * part] = np.frombuffer(row.counts, np.int64)
    return out


def _slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def required_overlap(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``n`` shares at least with any partner: ``ceil(percent * n / 100)``."""
    return -(-n * percent // 100)


def choose_prefix(frequencies: np.ndarray, percent: int) -> tuple[int, int]:
    """Prefix length and number of matches for a set, from its ordered frequencies.

    With ``m`` matches the prefix reads ``scan`` postings, and at most ``scan / m`` documents
    can reach ``m`` matches; the ``m`` with the least ``scan + VERIFY_COST * scan / m`` wins.
    """
    n = len(frequencies)
    need = int(required_overlap(n, percent))
    scan = np.cumsum(frequencies)[n - need:].astype(np.float64)
    matches = np.arange(1, need + 1)
    best = int(np.argmin(scan * (1 + VERIFY_COST / matches))) + 1
    return n - need + best, best


def _prefixes(frequencies: np.ndarray, k: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                sets, sizes = distinct_sets(*shingle_hashes(words_of(block), k))
                set_ids, matches, prefixes = [], [], []
                for s in sets:
                    if not len(s):
                        set_ids.append(None), matches.append(0), prefixes.append(s)
                        continue
                    f = frequencies[_slot(s)]
                    order = np.argsort(f, kind="stable")      # ties stay in order of the hash
                    length, m = choose_prefix(f[order], percent)
                    set_ids.append(_set_id(s)), matches.append(m), prefixes.append(s[order[:length]])
                ends = np.cumsum([0] + [len(p) for p in prefixes])
                yield pa.RecordBatch.from_arrays([
                    ids.slice(block.first, block.n), pa.array(sizes), pa.array(set_ids, pa.int64()),
                    pa.array(matches, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(np.concatenate(prefixes).view(np.int64)))],
                    ["doc_id", "n_shingles", "set_id", "matches", "prefix"])
    return run


def _set_id(sorted_set: np.ndarray) -> int:
    """One 64-bit id for a set of shingles: equal sets, and in practice only those, share it."""
    total = np.add.reduce(mix(sorted_set ^ np.uint64(0xA5A5A5A5))) + np.uint64(len(sorted_set))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _set_ids(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for block in text_blocks(texts):
                sets, _ = distinct_sets(*shingle_hashes(words_of(block), k))
                yield pa.RecordBatch.from_arrays([pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                                                  texts.slice(block.first, block.n)], ["set_id", "text"])
    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = 5,
                    percent: int = 80, block_shingles: int = 500_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document id reachable by links, itself included.
    Words are lower-cased (A-Z). A text of fewer than ``k`` words is one shingle; an empty,
    blank or null text has none, links with nothing and is its own component. Rows that
    repeat an id each give a row. A row with a null id takes part like any other; its
    component is null only if no member has an id. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    frequencies = shingle_frequencies(docs, "text", k)
    schema = "doc_id bigint, n_shingles bigint, set_id bigint, matches int, prefix array<bigint>"
    found = checkpoint(docs.mapInArrow(_prefixes(frequencies, k, percent), schema), "prefixes")

    members = _candidate_groups(found, percent, block_shingles)
    links = _verified_links(docs, members, k, percent)
    groups = connected_components(links)

    smallest = (found.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
                .join(groups, F.col("set_id") == F.col("node"), "left"))
    component = F.coalesce("component", "set_id")
    by_group = smallest.groupBy(component.alias("component")).agg(F.min("first").alias("component_id"))
    named = checkpoint(smallest.select("set_id", component.alias("component")).join(by_group, "component")
                       .select("set_id", "component_id"), "components")
    return (found.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))


def _candidate_groups(found: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """``set_id, doc_id, grp, block, others``: sets that may have a partner, by candidate group.

    ``others`` lists the blocks of the group, its own included, that may hold partners.
    """
    sets = found.where("set_id is not null")
    tokens = sets.select("set_id", "matches", F.explode("prefix").alias("token"))
    shared = (tokens.groupBy("token")
              .agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi"), F.min("matches").alias("least"),
                   F.count(F.lit(1)).alias("frequency"))
              .where("lo != hi").select("token", "least", "frequency"))
    hits = checkpoint(tokens.select("set_id", "token").join(shared, "token").distinct(), "shared")
    # A partner that asks for x matches shares x tokens whose smallest demand is x or less.
    up_to = Window.partitionBy("set_id").orderBy("least").rangeBetween(Window.unboundedPreceding, 0)
    enough = (hits.groupBy("set_id", "least").agg(F.count(F.lit(1)).alias("n"))
              .select("set_id", "least", F.sum("n").over(up_to).alias("n"))
              .where("n >= least").groupBy("set_id").agg(F.min("least").alias("demand")))
    sizes = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    candidates = checkpoint(enough.join(sizes, "set_id"), "candidates")
    # Partners share at least as many tokens as either demands, so each can do without the
    # most frequent half of its demand and they still have one in common. Their sizes lie
    # within one class of each other. Both keep unrelated texts with a common passage apart.
    common_first = Window.partitionBy("set_id").orderBy(F.desc("frequency"), "token")
    size_class = F.floor(F.log("n") * 0.999999 / (math.log(100 / percent) or 1)).cast("int")
    kept = checkpoint(hits.join(candidates, "set_id").withColumn("r", F.row_number().over(common_first))
                      .where("r > floor((demand - 1) / 2)")
                      .select("set_id", "token", F.explode(F.array(size_class, size_class + 1)).alias("class")), "linking_tokens")
    hubs = kept.groupBy("token", "class").agg(F.min("set_id").alias("hub"))
    groups = connected_components(kept.join(hubs, ["token", "class"]).select("set_id", "hub").distinct())
    members = groups.join(candidates, F.col("node") == F.col("set_id"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    members = checkpoint(members.join(blocks, "component").select(
        "set_id", "doc_id", F.col("component").alias("grp"), "blocks", block.alias("block")), "members")
    return members.join(_neighbour_blocks(kept, members), "set_id", "left").select(
        "set_id", "doc_id", "grp", "block", F.coalesce("others", F.array("block")).alias("others"))


def _neighbour_blocks(kept: DataFrame, members: DataFrame) -> DataFrame:
    """``set_id, others`` for sets of groups cut into blocks: the blocks they share a token with."""
    placed = kept.join(members.where("blocks > 1").select("set_id", "block"), "set_id")
    holders = placed.groupBy("token", "class").agg(F.array_sort(F.collect_set("block")).alias("holders"))
    # Copies share most of their tokens with the same blocks, so few different lists are left.
    return (placed.join(holders, ["token", "class"]).groupBy("set_id")
            .agg(F.array_distinct(F.flatten(F.collect_set("holders"))).alias("others")))


def _verified_links(docs: DataFrame, members: DataFrame, k: int, percent: int) -> DataFrame:
    """Links that connect every component, from whole sets compared block by block.

    Texts are fetched by document id; those that only rows without an id hold, by ``set_id``.
    """
    members = checkpoint(members, "placed_members")
    unnamed = members.where("doc_id is null")
    some_unnamed = not unnamed.isEmpty()
    size = members.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("others")).alias("blocks")).first()
    if 48 * size.rows + 4 * (size.blocks or 0) <= 48_000_000:        # bytes; else Spark shuffles both sides
        members = F.broadcast(members)
    pairs = F.expr("transform(others, o -> struct(least(o, block) as i, greatest(o, block) as j))")
    fetched = docs.join(members, "doc_id").select("set_id", "text", "grp", "block", "others")
    if some_unnamed:
        held = docs.where("doc_id is null").select("text").mapInArrow(_set_ids(k), "set_id bigint, text string")
        one_each = (held.join(unnamed, "set_id").groupBy("set_id", "grp", "block")
                    .agg(F.first("text").alias("text"), F.first("others").alias("others")))
        fetched = fetched.unionByName(one_each)
    texts = (fetched.select("set_id", "text", "grp", "block", F.explode(pairs).alias("p"))
             .select("set_id", "text", "grp", "block", "p.i", "p.j"))

    def verify(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}
        blocks: dict[int, int] = {}
        for batch in batches:
            ids, of = batch.column("set_id").to_pylist(), batch.column("block").to_pylist()
            for b in text_blocks(batch.column("text")):
                for i, s in enumerate(distinct_sets(*shingle_hashes(words_of(b), k))[0], b.first):
                    if len(s) and _set_id(s) == ids[i]:       # another text under a repeated id is no member
                        sets[ids[i]], blocks[ids[i]] = s, of[i]
        names = np.array(sorted(sets, key=lambda x: (len(sets[x]), x)), np.int64)
        a, b = spanning_links([sets[x] for x in names.tolist()], np.array([blocks[x] for x in names.tolist()]), percent)
        yield pa.RecordBatch.from_arrays([pa.array(names[a], pa.int64()), pa.array(names[b], pa.int64())], ["a", "b"])

    return texts.groupBy("grp", "i", "j").applyInArrow(verify, "a bigint, b bigint")


def spanning_links(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among ``sets`` (ordered by size) that connect all that are similar enough.

    Overlaps of one set with all later ones are counted at once from the postings of its
    shingles. Sets already connected are not linked again. With two blocks, only pairs
    across them count; pairs inside a block have a task of their own.
    """
    n, across = len(sets), len(set(blocks.tolist())) > 1
    left: list[int] = []
    right: list[int] = []
    if n < 2:
        return np.array(left, np.int64), np.array(right, np.int64)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(flat := np.concatenate(sets), kind="stable")
    values, postings = flat[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    run = np.cumsum(new) - 1
    end = np.append(np.flatnonzero(new)[1:], len(values))[run]
    after = np.empty(len(flat), np.int64)      # where the postings of later sets begin, for each shingle
    after[order] = np.arange(1, len(flat) + 1)
    until = np.empty(len(flat), np.int64)
    until[order] = end
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    label = np.arange(n)
    for i in range(n - 1):
        lo, count = after[bounds[i]:bounds[i + 1]], until[bounds[i]:bounds[i + 1]] - after[bounds[i]:bounds[i + 1]]
        total = int(count.sum())
        if not total:
            continue
        at = np.arange(total) + np.repeat(lo - (np.cumsum(count) - count), count)
        overlap = np.bincount(postings[at], minlength=n)
        similar = 100 * overlap >= percent * (sizes[i] + sizes - overlap)
        similar &= (overlap > 0) & (label != label[i])
        if across:
            similar &= blocks != blocks[i]
        for j in np.flatnonzero(similar).tolist():
            if label[j] != label[i]:
                left.append(i)
                right.append(j)
                label[label == label[j]] = label[i]
    return np.array(left, np.int64), np.array(right, np.int64)


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a document with a smaller id.

    Documents without words are no duplicates of each other and stay, as do rows without an
    id. Rows that repeat an id share its fate.
    """
    dropped = checkpoint(near_duplicates(docs, doc_id, text, k, percent).where("doc_id != component_id")
                         .select(F.col("doc_id").alias("_duplicate")).distinct(), "duplicates")
    if dropped.count() <= 4_000_000:         # 8 bytes each: at most 32 MB; else Spark shuffles both sides
        dropped = F.broadcast(dropped)
    return docs.join(dropped, F.col(f"`{doc_id}`").cast("bigint") == F.col("_duplicate"), "left_anti")
