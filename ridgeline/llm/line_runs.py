"""Dropping lines that many documents repeat, with levelled sorted runs of line hashes.

The index of lines is a set of runs: tables sorted by line hash with the number of
documents that hold the line and the largest document id among them. Each batch of documents is
anti-joined with the runs so far: lines that none of them holds are the batch's own, and the
others only add to the counts. Both become one new run. Once a level holds ``fanout`` runs, they
are merged into one run of the next level, so a line is rewritten once per level and a lookup
reads few runs. Runs are Parquet tables in a shared folder: a lost executor loses nothing, and
later batches go on from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.textarrays import LOWER, char_counts, lines_of, span_hashes, strip_spans, text_blocks
from ridgeline.session import checkpoint

KEY = ["h1", "h2"]


def _keys(block, min_chars: int):
    """Line bounds of a block, and for each line its 128-bit key and whether it is long enough."""
    start, end, bounds = lines_of(block)
    data = LOWER[block.data]
    a, b = strip_spans(data, start, end)
    long = char_counts(data, a, b) >= min_chars
    return start, end, bounds, long, span_hashes(data, a, b), span_hashes(data, a, b, second=True)


def line_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20) -> DataFrame:
    """``h1, h2, doc_id``: the distinct keys of each text's lines of at least ``min_chars``.

    A key is the line stripped of white space at both ends, with A-Z in lower case. Rows
    without an id have no place in the order of documents and give no keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                _, _, bounds, long, h1, h2 = _keys(block, min_chars)
                of = np.repeat(ids[block.first:block.first + block.n], np.diff(bounds))[long]
                order = np.lexsort((h2[long], h1[long], of))
                of, h1, h2 = of[order], h1[long][order], h2[long][order]
                new = np.ones(len(of), bool)
                new[1:] = (of[1:] != of[:-1]) | (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(h1[new].view(np.int64)), pa.array(h2[new].view(np.int64)),
                                                  pa.array(of[new], pa.int64())], [*KEY, "doc_id"])

    known = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint"), F.col(text))
    return known.mapInArrow(run, "h1 bigint, h2 bigint, doc_id bigint")


class LineRuns:
    """The levelled index of lines. ``levels[i]`` lists the runs of level ``i``."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, keys: DataFrame) -> None:
        """Add a batch of :func:`line_keys` as a run. Batches hold different documents."""
        batch = checkpoint(keys.distinct().groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")), "line_batch")
        own = self.new_lines(batch).withColumn("own", F.lit(True))
        known = batch.join(self.known(), KEY, "left_semi").withColumn("own", F.lit(False))
        self._store(own.union(known), 0)

    def known(self) -> DataFrame:
        """``h1, h2`` of every line so far. Each is the own line of one run, so none repeats."""
        runs = [run.where("own").select(*KEY) for level in self.levels for run in level]
        return reduce(DataFrame.union, runs, self.spark.createDataFrame([], "h1 bigint, h2 bigint"))

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(checkpoint(run.sortWithinPartitions(*KEY), f"line_run_{level}"))
        if len(self.levels[level]) == self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"), F.max("own").alias("own"))

    def lines(self) -> DataFrame:
        """``h1, h2, n_docs, last_doc`` over all batches so far."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return self.spark.createDataFrame([], "h1 bigint, h2 bigint, n_docs bigint, last_doc bigint")
        return (self._merged(runs) if len(runs) > 1 else runs[0]).drop("own")

    def new_lines(self, keys: DataFrame) -> DataFrame:
        """The rows of a batch whose lines no earlier batch holds."""
        return keys.join(self.known(), KEY, "left_anti")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 20,
                        min_docs: int = 3, batches: int = 4, fanout: int = 3) -> DataFrame:
    """All rows of ``docs`` with repeated lines removed from ``text``.

    A line whose key (see :func:`line_keys`) occurs in at least ``min_docs`` documents stays
    only in the document with the largest id that holds it. The table is indexed in
    ``batches``, each matched with the runs before it, and then with the finished runs. Adds ``n_lines``
    (before dropping) and ``n_dropped``. A null or empty text is one empty line and becomes
    an empty text; short lines and rows without an id are left as they are.
    """
    spark = docs.sparkSession
    keys = checkpoint(line_keys(docs, doc_id, text, min_chars)
                      .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "line_keys")
    runs = LineRuns(spark, fanout)
    for i in range(batches):
        runs.add(keys.where(F.col("batch") == i).drop("batch"))
    often = runs.lines().where(F.col("n_docs") >= min_docs)
    drops = checkpoint(keys.join(often, KEY).where("doc_id < last_doc").groupBy("doc_id")
                       .agg(F.collect_set(F.struct(*KEY)).alias("drops")), "line_drops")
    entries = drops.agg(F.sum(F.size("drops") + 2)).first()[0] or 0
    if entries <= 4_000_000:        # 16 bytes each: at most 64 MB; else Spark shuffles both sides
        drops = F.broadcast(drops)
    edit = _line_editor(min_chars)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = (docs.select(row, F.col(doc_id).cast("bigint").alias("id")).join(
        drops.withColumnRenamed("doc_id", "id"), "id", "left")
        .select("row", edit(F.col("row").getField(text), "drops.h1", "drops.h2").alias("edited")))
    return joined.select(*[(F.col("edited.text") if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns],
                         "edited.n_lines", "edited.n_dropped")


def _line_editor(min_chars: int):
    def edit(texts: pa.Array, h1: pa.Array, h2: pa.Array) -> pa.Array:
        n_lines, n_dropped, changed, new = [], [], np.zeros(len(texts), bool), []
        wanted = pc.is_valid(h1).to_numpy(zero_copy_only=False)
        for block in text_blocks(texts):
            rows = wanted[block.first:block.first + block.n]
            if not rows.any():
                feeds = np.searchsorted(np.flatnonzero(block.data == 10), block.offsets)
                n_lines.append(np.diff(feeds) + 1)
                n_dropped.append(np.zeros(block.n, np.int64))
                continue
            start, end, bounds, long, k1, k2 = _keys(block, min_chars)
            k1, k2 = k1.view(np.int64), k2.view(np.int64)
            gone = np.zeros(block.n, np.int64)
            for i in np.flatnonzero(rows).tolist():
                drop = set(zip(h1[block.first + i].as_py(), h2[block.first + i].as_py()))
                a, b = int(bounds[i]), int(bounds[i + 1])
                keep = [j for j, key in enumerate(zip(k1[a:b].tolist(), k2[a:b].tolist()), a)
                        if not (long[j] and key in drop)]
                gone[i] = b - a - len(keep)
                changed[block.first + i] = True
                new.append(b"\n".join(block.data[start[j]:end[j]].tobytes() for j in keep).decode())
            n_lines.append(np.diff(bounds))
            n_dropped.append(gone)
        kept = pc.fill_null(texts.cast(pa.string()), "")
        if new:
            kept = pc.replace_with_mask(kept, pa.array(changed), pa.array(new, pa.string()))
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())
        return pa.StructArray.from_arrays([kept, join(n_lines), join(n_dropped)], ["text", "n_lines", "n_dropped"])

    return F.arrow_udf(edit, "text string, n_lines bigint, n_dropped bigint").asNondeterministic()
