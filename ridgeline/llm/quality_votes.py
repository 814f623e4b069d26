"""Quality rules as noisy voters instead of a list of tests that all must pass.

Each rule looks at a few counts of a text and votes good, bad or abstains. How far a rule
can be trusted is not set by hand: expectation-maximisation over the votes of all documents
estimates how often each rule votes bad on good and on bad texts, and from these the
probability that a text is good. The fit needs only the number of documents with each
combination of votes, a table whose size depends on the number of rules, not of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.textarrays import (SPACE, char_counts, lines_of, of_text, repeats, shingle_hashes, span_hashes,
                                      text_blocks, words_of)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower",
          "n_marks"]

# Rules: a ratio in percent, below which a text looks good and above which it looks bad.
# Between the two, and where the divisor is 0, the rule abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 2, 10),
    "capitals": ("n_upper", "n_upper + n_lower", 20, 50),
    "exclamation and question marks": ("n_marks", "n_words", 10, 40),
    "repeated word runs": ("n_repeat_words", "n_words", 5, 20),
    "repeated lines": ("n_dup_lines", "n_lines", 10, 30),
    "long words": ("word_chars", "n_words", 1000, 2000),
    "few words": ("10", "n_words", 20, 100),
}


def _marked(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS = _marked("#*$%&|<>")
UPPER, LOWER_CASE = _marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _marked("abcdefghijklmnopqrstuvwxyz")
MARKS = _marked("!?")


def _count(texts: pa.Array) -> pa.Array:
    parts = []
    for block in text_blocks(texts):
        data, lo, hi, n = block.data, block.offsets[:-1], block.offsets[1:], block.n
        words = words_of(block, lower=False)
        start, end, line_bounds = lines_of(block)
        worded = char_counts(data, start, end, ~SPACE) > 0
        line_text = of_text(line_bounds)[worded]
        earlier, _ = repeats(span_hashes(data, start[worded], end[worded]), line_text)
        runs, bounds = shingle_hashes(words, 5, short_texts=False)
        run_text = of_text(bounds)
        _, twice = repeats(runs, run_text)
        first = np.flatnonzero(twice)
        first += words.bounds[run_text[first]] - bounds[run_text[first]]      # the run's first word
        cover = np.zeros(len(words.start) + 6, np.int64)
        cover[:len(words.start) + 1] += np.bincount(first, minlength=len(words.start) + 1)
        cover[5:] -= np.bincount(first, minlength=len(words.start) + 1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:len(words.start)]) > 0)])
        parts.append(np.stack([
            np.diff(words.bounds), char_counts(data, lo, hi) - char_counts(data, lo, hi, SPACE),
            char_counts(data, lo, hi, SYMBOLS), np.bincount(line_text[earlier], minlength=n),
            covered[words.bounds[1:]] - covered[words.bounds[:-1]], np.bincount(line_text, minlength=n),
            char_counts(data, lo, hi, UPPER), char_counts(data, lo, hi, LOWER_CASE), char_counts(data, lo, hi, MARKS)]))
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in table], COUNTS)


def text_counts(text: Column | str) -> Column:
    """A struct of the counts in ``COUNTS`` for a text (null: empty).

    ``n_dup_lines`` are lines with a word that equal an earlier line, ``n_repeat_words`` the
    words inside 5-word runs that occur twice or more, ``n_lines`` the lines with a word.
    """
    return F.arrow_udf(_count, ", ".join(f"{c} bigint" for c in COUNTS)).asNondeterministic()(text)


def vote_pattern(counts: str) -> Column:
    """The votes of all rules on a struct of counts as one number in base 3, first rule
    lowest: 0 abstains, 1 good, 2 bad."""
    total = F.lit(0)
    for i, (part, whole, good, bad) in enumerate(RULES.values()):
        named = [" + ".join(x if x.isdigit() else f"{counts}.{x}" for x in e.split(" + ")) for e in (part, whole)]
        part, whole = F.expr(named[0]), F.expr(named[1])
        vote = F.when(whole == 0, 0).when(100 * part <= good * whole, 1).when(100 * part > bad * whole, 2).otherwise(0)
        total = total + vote * 3 ** i
    return total.cast("int")


@dataclass
class VoteModel:
    """Latent kinds of text: kind 0 is good, and each rule heads one kind of bad text."""

    shares: np.ndarray         # share of each kind
    bad_votes: np.ndarray      # by kind and rule: share of bad votes among the rule's votes

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of each kind (rows) for texts with these vote patterns (columns)."""
        votes = np.asarray(patterns, np.int64)[:, None] // 3 ** np.arange(self.bad_votes.shape[1]) % 3
        logs = np.log(self.shares)[:, None] + np.log(self.bad_votes) @ (votes == 2).T + np.log1p(-self.bad_votes) @ (votes == 1).T
        weights = np.exp(logs - logs.max(0, initial=-np.inf))
        return weights / weights.sum(0)

    def probability(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that texts with these vote patterns are good."""
        return self.posterior(patterns)[0]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, n_rules: int = len(RULES), rounds: int = 500,
              most_false: float = 0.01) -> VoteModel:
    """Expectation-maximisation over vote patterns and the number of texts with each.

    Rules look for different faults, so bad texts are not alike: every rule heads a kind of
    bad text of its own, on which others may vote bad too. A rule is taken to condemn at most
    a share ``most_false`` of good texts. Each kind starts as if seen on ten texts, so a rule
    that never votes stays neutral and an empty table still gives a model.
    """
    votes = np.asarray(patterns, np.int64)[:, None] // 3 ** np.arange(n_rules) % 3
    counts = np.asarray(counts, np.float64)
    start = np.vstack([np.full(n_rules, most_false), np.full((n_rules, n_rules), 0.1) + 0.8 * np.eye(n_rules)])
    model = VoteModel(np.append(0.8, np.full(n_rules, 0.2 / n_rules)), start)
    for _ in range(rounds):
        weights = model.posterior(patterns) * counts
        rates = (weights @ (votes == 2) + 10 * start) / (weights @ (votes > 0) + 10)
        rates[0] = np.minimum(rates[0], most_false)
        shares = weights.sum(1) + np.append(8, np.full(n_rules, 2 / n_rules))
        moved = np.abs(rates - model.bad_votes).max()
        model = VoteModel(shares / shares.sum(), rates)
        if moved < 1e-9:
            break
    return model


def fit_quality(counted: DataFrame, counts: str = "counts") -> tuple[VoteModel, DataFrame]:
    """Fit the rules on every row of a table with a struct of counts. Also returns
    ``pattern, quality`` for each vote pattern that occurs (at most ``3 ** rules`` rows)."""
    seen = counted.groupBy(vote_pattern(counts).alias("pattern")).count().toPandas()
    model = fit_votes(seen["pattern"].to_numpy(), seen["count"].to_numpy())
    rows = list(zip(seen["pattern"].tolist(), model.probability(seen["pattern"].to_numpy()).tolist()))
    return model, counted.sparkSession.createDataFrame(rows, "pattern int, quality double")


def base_failed(counts: str) -> Column:
    """Texts that fail whatever the votes: under 10 words, or over a fifth of them repeated."""
    return F.expr(f"{counts}.n_words < 10 or 100 * {counts}.n_repeat_words > 20 * {counts}.n_words")


def with_quality(counted: DataFrame, least: float = 0.5, counts: str = "counts") -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability) and ``kept`` to a table of counts.

    ``kept`` is false where ``base_failed`` is true, and else says whether the probability
    reaches ``least``. Null and empty texts have no words and fail.
    """
    _, qualities = fit_quality(counted, counts)
    return (counted.withColumn("pattern", vote_pattern(counts)).join(F.broadcast(qualities), "pattern")
            .drop("pattern").withColumn("base_failed", base_failed(counts))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)))


def keep_good_documents(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns. An empty table stays empty."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    counted = docs.select(row, text_counts(F.col(f"`{text}`")).alias("counts"))
    _, qualities = fit_quality(counted.select("counts"))
    judged = counted.withColumn("pattern", vote_pattern("counts")).join(F.broadcast(qualities), "pattern")
    return judged.where(~base_failed("counts") & (F.col("quality") >= least)).select("row.*")
