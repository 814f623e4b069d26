"""Sampling documents so that token shares follow given targets in several groupings at once.

Token weights are raked by iterative proportional fitting: in turn for each grouping (source,
language, topic), the sampling probabilities of its groups are scaled until the expected
tokens match the targets. A probability never exceeds 1, so a group that is too small for its
target is taken whole and the others fill up. Every value has a target of its own; totals and
probabilities are kept in tables, so a grouping can have any number of values. Documents are then drawn one by one
with the probability of their cell, from a hash of their id and content, so a repeated run
draws the same ones and copies of a text are drawn independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.textarrays import of_text, text_blocks, words_of
from ridgeline.session import checkpoint

BROADCAST_ROWS = 500_000      # larger tables of groups or cells are joined by shuffling both sides


def _profile(topics: int):
    def run(texts: pa.Array) -> pa.Array:
        n_tokens, topic = [], []
        for block in text_blocks(texts):
            words = words_of(block)
            text = of_text(words.bounds)
            content = (words.end - words.start >= 6)      # longer words; short ones mark the language
            scores = np.stack([np.bincount(text[content], weights=((words.hash[content] >> np.uint64(8 * t)) & np.uint64(255))
                                           .astype(np.float64) - 127.5, minlength=block.n) for t in range(topics)])
            n_tokens.append(np.diff(words.bounds))
            topic.append(scores.argmax(0))
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.zeros(0), kind)
        return pa.StructArray.from_arrays([join(n_tokens, pa.int64()), join(topic, pa.int32())], ["n_tokens", "topic"])
    return run


def text_profile(text: Column | str, topics: int = 8) -> Column:
    """``n_tokens`` (words) and ``topic`` of a text: which of up to eight fixed random directions
    its longer words lean to most. Similar texts share a topic; a text without words has topic 0."""
    return F.arrow_udf(_profile(topics), "n_tokens bigint, topic int").asNondeterministic()(text)


def tempered_tokens(sizes: DataFrame, total: float, power: float = 0.7) -> DataFrame:
    """``sizes`` (a row per group, with its tokens ``n``) plus ``wanted``, the tokens to draw of
    each group: ``total`` in all, in proportion to ``n ** power``, and no more than a group has."""
    raised = F.pow("n", F.lit(power))
    scale = total / (sizes.agg(F.sum(raised)).first()[0] or 1)
    while True:
        whole = raised * scale >= F.col("n")
        taken, rest = sizes.agg(F.sum(F.when(whole, F.col("n"))), F.sum(F.when(~whole, raised))).first()
        larger = (total - (taken or 0)) / rest if rest else scale
        if larger <= scale * (1 + 1e-9):
            return sizes.withColumn("wanted", F.least(raised * scale, "n"))
        scale = larger


def _join_groups(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """``left`` with the other columns of ``right``, which has one row for each value of ``columns``, null included."""
    named = right.select(*[F.col(c).alias(f"_{c}") if c in columns else F.col(c) for c in right.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    return left.join(named, same).drop(*[f"_{c}" for c in columns])


def _small(table: DataFrame) -> bool:
    return table.count() <= BROADCAST_ROWS


def rake(cells: DataFrame, columns: list[str], keep: float, small: list[bool], tolerance: float = 1e-5,
         rounds: int = 500) -> DataFrame:
    """``cells`` plus ``probability``, raked until a round moves less than ``tolerance`` of the sample.

    ``cells`` has the tokens ``n`` of every combination of ``columns``, and in ``wanted_<column>``
    the tokens to draw of its group. Groups without tokens are not scaled. ``small`` tells which
    groupings have few enough groups to broadcast their factors.
    """
    now = cells.withColumn("probability", F.lit(float(keep)))
    for _ in range(rounds):
        now = now.withColumn("before", F.col("probability"))
        for column, broadcast in zip(columns, small):
            drawn = F.sum(F.col("probability") * F.col("n"))
            factors = now.groupBy(column).agg(F.when(drawn > 0, F.max(f"wanted_{column}") / drawn).otherwise(1.0).alias("factor"))
            now = (_join_groups(now, F.broadcast(factors) if broadcast else factors, [column])
                   .withColumn("probability", F.least(F.lit(1.0), F.col("probability") * F.col("factor"))).drop("factor"))
        now = checkpoint(now, "raked_cells")
        moved, drawn = now.agg(F.sum(F.abs(F.col("probability") - F.col("before")) * F.col("n")),
                               F.sum(F.col("probability") * F.col("n"))).first()
        now = now.drop("before")
        if (moved or 0) <= tolerance * (drawn or 0):
            break
    return now


def sampling_probabilities(profiled: DataFrame, columns: list[str], tokens: str = "n_tokens", keep: float = 0.5,
                           power: float = 0.7) -> DataFrame:
    """``columns, probability``: a row for every combination of values, fitted on the tokens of every
    row so that the sample holds ``keep`` of all tokens, with tempered shares of each column's values."""
    cells = checkpoint(profiled.groupBy(*columns).agg(F.coalesce(F.sum(tokens), F.lit(0)).cast("double").alias("n")), "mix_cells")
    total = keep * (cells.agg(F.sum("n")).first()[0] or 0)
    aimed, small = cells, []
    for column in columns:
        sizes = checkpoint(cells.groupBy(column).agg(F.sum("n").alias("n")), "mix_groups")
        small.append(_small(sizes))
        wanted = tempered_tokens(sizes, total, power).select(column, F.col("wanted").alias(f"wanted_{column}"))
        aimed = _join_groups(aimed, F.broadcast(wanted) if small[-1] else wanted, [column])
    return rake(checkpoint(aimed, "mix_targets"), columns, keep, small).select(*columns, "probability")


def draw(profiled: DataFrame, columns: list[str], probabilities: DataFrame, doc_id: Column, content: Column, seed: int = 0) -> DataFrame:
    """The rows drawn, with their ``probability``.

    Rows equal in both ``doc_id`` and ``content`` are one document and share one fate. Rows
    without an id are told apart by their place in the input, so their draw repeats only
    while the input is read in the same parts.
    """
    place = F.when(doc_id.isNull(), F.monotonically_increasing_id())
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, place, content), 11) / float(1 << 53)
    if _small(probabilities):
        probabilities = F.broadcast(probabilities)
    return (_join_groups(profiled.withColumn("uniform", uniform), probabilities, columns)
            .where("uniform < probability").drop("uniform"))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", lang: str = "lang", keep: float = 0.5,
                  power: float = 0.7, seed: int = 0, doc_id: str = "doc_id") -> DataFrame:
    """Draw documents towards tempered shares of source, language and topic.

    Returns the drawn rows with all their columns plus ``sampling_probability``. Null sources
    and languages are groups like any other. Texts without words carry no weight and
    are drawn like the others of their cell. An empty table stays empty.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    profiled = (docs.select(row, text_profile(F.col(f"`{text}`")).alias("p"))
                .select("row", "p.*", F.col("row").getField(source).alias("source"), F.col("row").getField(lang).alias("lang")))
    columns = ["source", "lang", "topic"]
    drawn = draw(profiled, columns, sampling_probabilities(profiled, columns, keep=keep, power=power),
                 F.col("row").getField(doc_id), F.col("row").getField(text), seed)
    return drawn.select("row.*", F.col("probability").alias("sampling_probability"))
