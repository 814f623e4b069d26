"""How filters overlap, and what each one costs in every order of application.

Whoever chains filters sees only what each removes after those before it. The audit gives the
whole picture: for every order, what each step removes, what it would have removed had an
earlier filter not done so, and each filter's share over all orders (its Shapley value).

Documents are first counted by the set of filters they fail. For these sets and all orders, the
removing step is a matrix product in which plus and minimum take the place of times and plus:
a filter that a set fails adds 0 to its position in the order, one that it passes adds infinity,
and the smallest sum is the step that removes the set. Everything else follows from counts added
up by step. Only the counting touches documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.textarrays import char_counts, of_text, repeats, text_blocks, words_of
from ridgeline.session import checkpoint

UPPER, SIGNS = np.zeros(256, bool), np.zeros(256, bool)
UPPER[65:91] = True
SIGNS[list(b"#$%&*|")] = True


def text_faults(text: Column | str, min_words: int = 50, min_distinct: int = 65, max_upper: int = 5) -> Column:
    """The faults of a text as the bits of an integer. 1: fewer than ``min_words`` words; 2: under
    ``min_distinct`` per cent of them distinct; 4: over ``max_upper`` per cent of the characters
    are A-Z; 8: one of ``#$%&*|`` occurs. A null text counts as empty, which is only too short."""
    def find(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.int32)
        for block in text_blocks(texts):
            words = words_of(block, lower=False)
            n_words = np.diff(words.bounds)
            of = of_text(words.bounds)
            distinct = n_words - np.bincount(of[repeats(words.hash, of)[0]], minlength=block.n)
            count = lambda marked=None: char_counts(block.data, block.offsets[:-1], block.offsets[1:], marked)
            faults = [n_words < min_words, 100 * distinct < min_distinct * n_words,
                      100 * count(UPPER) > max_upper * count(), count(SIGNS) > 0]
            out[block.first:block.first + block.n] = sum(fault.astype(np.int32) << i for i, fault in enumerate(faults))
        return pa.array(out)

    return F.arrow_udf(find, "int").asNondeterministic()(text)


def first_holders(rows: DataFrame, content: str, doc_id: str) -> DataFrame:
    """``rows`` plus ``copied``: whether a smaller id has the same content.

    The join is on content and id together, so a content that a third of all rows share is
    spread over all tasks. Rows without an id have no place in the order: they are no copies and
    make none.
    """
    first = rows.groupBy(content).agg(F.min(doc_id).alias(doc_id)).withColumn("copied", F.lit(False))
    return rows.join(first, [content, doc_id], "left").withColumn(
        "copied", F.coalesce("copied", F.col(doc_id).isNotNull()))


def removal_steps(n_filters: int, orders: np.ndarray) -> np.ndarray:
    """The position (from 0) at which each order removes each set of failed filters, one row per
    set; ``n_filters`` where nothing does. ``orders`` lists filter numbers, one row per order."""
    fails = np.arange(1 << n_filters)[:, None] >> np.arange(n_filters) & 1
    mask = np.where(fails == 1, 0, n_filters)
    position = np.argsort(orders, axis=1)
    steps = np.full((len(fails), len(orders)), n_filters)
    for f in range(n_filters):
        np.minimum(steps, mask[:, f, None] + position[None, :, f], out=steps)
    return steps


def audit_filters(failures: DataFrame, part: str, failed: str, filters: str, marks: dict[str, str]) -> DataFrame:
    """Effects of every filter in every order, for each value of ``part``.

    ``failed`` holds each document's failed filters as bits, in the order of the letters of
    ``filters``; ``marks`` names 0/1 columns whose losses are counted too, as output name to
    column. Returns, per part, order and step (from 1), in numbers of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter, but removed earlier),
    ``unique_fails`` (failing no other filter), each mark's loss and ``shapley`` (removed by the
    filter, summed over all orders). Null parts count as the empty string and null marks as 0; an
    empty table gives no rows.
    """
    n = len(filters)
    counts = (failures.groupBy(F.coalesce(part, F.lit("")).alias("part"), F.col(failed).alias("failed"))
              .agg(F.count(F.lit(1)).alias("docs"), *[F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).alias(name)
                                                      for name, c in marks.items()]))
    weights = ["docs", *marks]
    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *weights)).alias("sets"))
    longs = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = np.array(list(permutations(range(n))))
        names = ["".join(filters[f] for f in order) for order in orders]
        steps = removal_steps(n, orders)
        sets = np.arange(1 << n)
        row = np.arange(len(orders))
        for batch in batches:
            for name, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                weight = np.zeros((1 << n, len(weights)), np.int64)
                for entry in found:
                    weight[entry["failed"]] = [entry[w] for w in weights]
                gone = np.zeros((len(orders), n + 1, len(weights)), np.int64)
                for s in sets:                                    # add each set's counts at its step in every order
                    gone[row, steps[s]] += weight[s]
                removed = gone[:, :n, 0]
                fails = np.array([weight[sets >> f & 1 == 1, 0].sum() for f in range(n)])
                shapley = np.bincount(orders.ravel(), removed.ravel().astype(np.float64), n).astype(np.int64)
                columns = [weight[:, 0].sum() - np.cumsum(removed, axis=1), removed, fails[orders] - removed,
                           weight[1 << np.arange(n), 0][orders], *[gone[:, :n, i + 1] for i in range(len(marks))], shapley[orders]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * orders.size, pa.string()), pa.array(np.repeat(names, n).tolist(), pa.string()),
                     pa.array(np.tile(np.arange(1, n + 1), len(orders)), pa.int32()), *[pa.array(c.ravel(), pa.int64()) for c in columns]],
                    ["part", "filter_order", "step", *longs])

    return per_part.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in longs))


def audit_text_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Audit five filters over whole texts: A to D are :func:`text_faults`, E removes copies of a
    text that a smaller id holds. ``labels`` (``doc_id, quality, toxic``) tells what is lost; a
    document counts as good or toxic if any row of it there says so."""
    content = F.substring(F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)), 1, 16)
    rows = checkpoint(docs.select(F.col(doc_id).alias("doc_id"), F.col(part).alias("part"), content.alias("content"),
                                  text_faults(text).alias("faults")), "filter_faults")
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    failures = (first_holders(rows, "content", "doc_id").join(marked, "doc_id", "left")
                .select("part", "good", "toxic", (F.col("faults") + F.when(F.col("copied"), 16).otherwise(0)).alias("failed")))
    return audit_filters(failures, "part", "failed", "ABCDE", {"good_lost": "good", "toxic_lost": "toxic"})
