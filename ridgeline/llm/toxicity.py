"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single words. A factorization machine also gives every
term a short vector, and the product of two terms' vectors is the weight of meeting both in
one text, such as an insult together with the mention of a group. Terms are the words of a
text and their first letters (which stand for a stem in inflected languages), hashed into a
fixed number of buckets, so the model's size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.labelled import label_sample
from ridgeline.llm.textarrays import LOWER, SpanHasher, Block, of_text, text_blocks, words_of

BUCKET_BITS = 22
STEMS = (4, 5, 6)          # bytes of a word taken as its stem
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Term buckets of a block and the text of each, with repeats."""
    data = LOWER[block.data]
    data[PUNCTUATION[data]] = 32           # so that a full stop does not make another word
    words = words_of(Block(block.first, data, block.offsets), hashed=False)
    hashes, text, length = SpanHasher(data), of_text(words.bounds), words.end - words.start
    parts = [(hashes(words.start, words.end), text)]
    for stem in STEMS:
        longer = length > stem
        parts.append((hashes(words.start[longer], words.start[longer] + stem), text[longer]))
    return (np.concatenate([h for h, _ in parts]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.concatenate([t for _, t in parts])


@dataclass
class FactorizationMachine:
    """Scores ``bias + sum(linear) + sum of products of factors`` over the known terms of a text."""

    buckets: np.ndarray        # sorted buckets of the terms with a weight
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def logits(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Scores of ``n`` texts from pairs of text and term number, each pair once."""
        sums = np.stack([np.bincount(text, self.factors[term, f], n) for f in range(self.factors.shape[1])])
        squares = np.bincount(text, (self.factors[term] ** 2).sum(1), n)
        return self.bias + np.bincount(text, self.linear[term], n) + ((sums ** 2).sum(0) - squares) / 2


def fit_machine(bounds: np.ndarray, buckets: np.ndarray, labels: np.ndarray, min_texts: int = 10, factors: int = 4, epochs: int = 5,
                batch: int = 512, rate: float = 0.05, decay: float = 0.02, seed: int = 7) -> FactorizationMachine:
    """Fit on texts given by their distinct term buckets; text i has ``buckets[bounds[i]:bounds[i + 1]]``.

    Every term that at least ``min_texts`` texts hold gets weights. What a term says about the
    label alone (chi-squared) sets how fast it learns, between a fiftieth of ``rate`` and all of it:
    the many that say little are slow, but free to learn what they say in pairs. All weights decay
    in every step, which keeps those of useless terms near zero.
    """
    labels = np.asarray(labels, np.float64)
    n, positive = len(labels), labels.sum()
    start = float(np.log((positive + 1) / (n - positive + 1)))
    text = of_text(bounds)
    known, inverse, count = np.unique(buckets, return_inverse=True, return_counts=True)
    if not len(known) or positive in (0, n):
        return FactorizationMachine(np.zeros(0, np.int32), start, np.zeros(0), np.zeros((0, factors)))
    used = (count >= min_texts) & (count < n)
    hits, expected = np.bincount(inverse, labels[text], len(known))[used], (count * positive / n)[used]
    chi = (hits - expected) ** 2 / (expected * (1 - positive / n) * (1 - count[used] / n))
    pace = rate * np.clip(chi / 100, 0.02, 1)[:, None]
    known, term = known[used], np.where(used, np.cumsum(used) - 1, -1)[inverse]
    text, term = text[term >= 0], term[term >= 0]
    bounds = np.searchsorted(text, np.arange(n + 1))
    rng = np.random.default_rng(seed)
    weights = np.concatenate([np.zeros((len(known), 1)), rng.normal(0, 0.02, (len(known), factors))], axis=1)
    model = FactorizationMachine(known, start, weights[:, 0], weights[:, 1:])
    mean, spread, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(epochs):
        order = rng.permutation(n)
        for lo in range(0, n, batch):
            rows = np.sort(order[lo:lo + batch])
            sizes = bounds[rows + 1] - bounds[rows]
            at = np.arange(sizes.sum()) + np.repeat(bounds[rows] - (np.cumsum(sizes) - sizes), sizes)
            t, of = term[at], np.repeat(np.arange(len(rows)), sizes)
            error = 1 / (1 + np.exp(-np.clip(model.logits(of, t, len(rows)), -50, 50))) - labels[rows]
            v, e = model.factors[t], error[of][:, None]
            sums = np.stack([np.bincount(of, column, len(rows)) for column in v.T], 1)
            grads = np.concatenate([e, e * (sums[of] - v)], 1) / len(rows)
            grad = np.stack([np.bincount(t, g, len(known)) for g in grads.T], 1)
            step += 1
            mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad ** 2
            weights *= 1 - decay * rate
            weights -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
            model.bias -= rate * float(error.mean())
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                 max_rows: int = 12_000) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents. Without any, every text scores one half."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                bucket, of = _terms(block)
                keys = np.unique(of.astype(np.int64) << 32 | bucket)
                bounds = np.searchsorted(keys, np.arange(block.n + 1) << 32)
                found = [(keys[a:b] & 0xFFFFFFFF).astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.n), pa.array(found, pa.binary())],
                                                 ["label", "terms"])

    sample = F.broadcast(label_sample(labels, doc_id, label, max_rows))
    rows = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")).join(sample, "doc_id")
            .select("label", "text").mapInArrow(terms, "label int, terms binary").toPandas())
    found = [np.frombuffer(t, np.int32) for t in rows["terms"]]
    bounds = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int64)
    return fit_machine(bounds, np.concatenate(found) if found else np.zeros(0, np.int32), rows["label"].to_numpy())


def toxicity_score(text: Column | str, model: FactorizationMachine) -> Column:
    """The probability, 0 to 1, that a text is toxic. Null and empty texts get the score of a
    text without known terms."""
    known = np.zeros(1 << BUCKET_BITS, bool)
    known[model.buckets] = True

    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for block in text_blocks(texts):
            bucket, of = _terms(block)
            keep = known[bucket]
            keys = np.unique(of[keep].astype(np.int64) << 32 | bucket[keep])
            term = np.searchsorted(model.buckets, (keys & 0xFFFFFFFF).astype(np.int32))
            logits = model.logits(keys >> 32, term, block.n)
            out[block.first:block.first + block.n] = 1 / (1 + np.exp(-np.clip(logits, -700, 700)))
        return pa.array(out)

    return F.arrow_udf(score, "double").asNondeterministic()(text)
