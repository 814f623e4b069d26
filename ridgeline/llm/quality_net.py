"""Quality scores from random-indexing word vectors and a small neural network.

Random indexing gives each word a fixed sparse random vector; the meaning vector of a word is
the sum of its neighbours' random vectors over the whole corpus. Words used alike get similar
vectors, in one pass and without a vocabulary: words, and their shapes (capitals, digits and
punctuation, which tell markup from prose), are hashed into a fixed number of buckets. A
document is the mean of its vectors with a few figures on how they vary. A network with one
hidden layer turns that into a probability, and a temperature fitted on rows kept apart from
training makes it match observed frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.labelled import label_sample
from ridgeline.llm.textarrays import Block, SpanHasher, of_text, text_blocks, words_of
from ridgeline.session import checkpoint

BUCKET_BITS, DIMS, NONZERO = 14, 32, 4
BUCKETS = 1 << BUCKET_BITS
_BLOCK_BYTES = 1 << 19
# Shape of a byte: capitals, small letters and digits collapse, all else stays itself.
SHAPE = np.arange(256, dtype=np.uint8)
SHAPE[48:58], SHAPE[65:91], SHAPE[97:123], SHAPE[128:] = 48, 65, 97, 97


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of its shape (first two and last three bytes), and word bounds."""
    words = words_of(block, lower=False)
    shapes = SpanHasher(SHAPE[block.data])
    shape = shapes(words.start, np.minimum(words.start + 2, words.end)) ^ (
        shapes(np.maximum(words.end - 3, words.start), words.end) >> np.uint64(1))
    bucket = lambda h: (h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return bucket(words.hash), bucket(shape), words.bounds


def word_vectors(docs: DataFrame, text: str = "text", window: int = 2) -> np.ndarray:
    """Unit vectors of all buckets, gathered from every document (2 MB at any scale)."""
    rng = np.random.default_rng(14)
    places = np.argsort(rng.random((BUCKETS, DIMS)), axis=1)[:, :NONZERO]
    signs = np.where(np.arange(NONZERO) % 2, -1.0, 1.0)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMS)
        for batch in batches:
            for block in text_blocks(batch.column(0), _BLOCK_BYTES):
                word, shape, bounds = _tokens(block)
                of = of_text(bounds)
                for distance in range(1, window + 1):
                    near = of[distance:] == of[:-distance]
                    a, b = np.flatnonzero(near), np.flatnonzero(near) + distance
                    for centre, other in ((a, b), (b, a)):
                        for kind in (word, shape):
                            for i in range(NONZERO):
                                total += signs[i] * np.bincount(kind[centre] * DIMS + places[kind[other], i], minlength=len(total))
        rows = total.astype(np.float32).reshape(64, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([r.tobytes() for r in rows], pa.binary())],
                                         ["part", "sums"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * DIMS // 64)
        for batch in batches:
            for row in batch.column("sums"):
                total += np.frombuffer(row.as_buffer(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         ["part", "sums"])

    schema = "part int, sums binary"
    vectors = np.zeros((64, BUCKETS * DIMS // 64))
    for row in docs.select(text).mapInArrow(gather, schema).groupBy("part").applyInArrow(add, schema).collect():
        vectors[row.part] = np.frombuffer(row.sums)
    vectors = vectors.reshape(BUCKETS, DIMS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(vectors: np.ndarray, block: Block) -> np.ndarray:
    """Features of each text: mean word and shape vectors, how much they vary, how alike
    neighbouring words are, and the length. A text without words is all zeros."""
    word, shape, bounds = _tokens(block)
    n = np.diff(bounds)
    some = np.flatnonzero(n)
    out = np.zeros((block.n, 2 * DIMS + 4), np.float32)
    if not len(some):
        return out
    size = n[some][:, None].astype(np.float32)
    for i, kind in enumerate((word, shape)):
        out[some, i * DIMS:(i + 1) * DIMS] = np.add.reduceat(vectors[kind], bounds[some], axis=0) / size
        out[some, 2 * DIMS + i] = np.linalg.norm(out[some, i * DIMS:(i + 1) * DIMS], axis=1)
    of = of_text(bounds)
    alike = of[1:][(word[1:] == word[:-1]) & (of[1:] == of[:-1])]
    out[:, 2 * DIMS + 2] = np.bincount(alike, minlength=block.n) / np.maximum(n, 1)
    out[:, 2 * DIMS + 3] = np.log1p(n) / 8
    return out


def document_vector(text: Column | str, vectors: np.ndarray) -> Column:
    """The pooled features of a text as an array of floats."""
    def pool(texts: pa.Array) -> pa.Array:
        rows = [_pool(vectors, block) for block in text_blocks(texts, _BLOCK_BYTES)]
        flat = np.concatenate(rows) if rows else np.zeros((0, 2 * DIMS + 4), np.float32)
        ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.reshape(-1)))

    return F.arrow_udf(pool, "array<float>").asNondeterministic()(text)


@dataclass
class QualityNet:
    """Two layers of weights on scaled features, and the temperature of the result."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -700, 700)))


def fit_net(x: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 128, rate: float = 3e-3,
            decay: float = 1e-4, seed: int = 3) -> QualityNet:
    """Train on four fifths of the rows and fit the temperature on the rest."""
    rng = np.random.default_rng(seed)
    x, y = np.asarray(x, np.float64), np.asarray(labels, np.float64)
    width = x.shape[1]
    weights = [rng.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, 0.1, hidden), np.zeros(())]
    net = QualityNet(x.mean(0) if len(x) else np.zeros(width), x.std(0) + 1e-3 if len(x) else np.ones(width), weights)
    order = rng.permutation(len(x))
    apart, train = order[:len(x) // 5], order[len(x) // 5:]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        rng.shuffle(train)
        for lo in range(0, len(train), batch):
            rows = train[lo:lo + batch]
            z = (x[rows] - net.centre) / net.scale
            h = np.maximum(z @ net.weights[0] + net.weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(h @ net.weights[2] + net.weights[3], -50, 50))) - y[rows]) / len(rows)
            back = error[:, None] * net.weights[2] * (h > 0)
            grads = [z.T @ back + decay * net.weights[0], back.sum(0), h.T @ error + decay * net.weights[2], error.sum()]
            step += 1
            for i, g in enumerate(grads):
                m, v = 0.9 * moments[i][0] + 0.1 * g, 0.999 * moments[i][1] + 0.001 * g ** 2
                moments[i] = (m, v)
                net.weights[i] = net.weights[i] - rate * m / (1 - 0.9 ** step) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(apart):
        logits, target = net.logits(x[apart]), y[apart]
        grid = np.geomspace(0.25, 8, 60)
        loss = [np.logaddexp(0, np.where(target == 1, -1, 1) * logits / t).sum() for t in grid]
        net.temperature = float(grid[int(np.argmin(loss))])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  max_rows: int = 20_000) -> DataFrame:
    """``doc_id, score`` for every row: the probability, 0 to 1, that its text is good.

    Word vectors are gathered from all documents; the network is fitted on at most
    ``max_rows`` labelled ones. Null and empty texts get the score of a text without words.
    """
    vectors = word_vectors(docs, text)
    pooled = checkpoint(docs.select(F.col(doc_id).alias("doc_id"), document_vector(F.col(text), vectors).alias("x")), "pooled")
    sample = F.broadcast(label_sample(labels, doc_id, label, max_rows))
    rows = pooled.join(sample, "doc_id").select("x", "label").toPandas()
    x = np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, 2 * DIMS + 4))
    net = fit_net(x, rows["label"].to_numpy())

    def score(features: pa.Array) -> pa.Array:
        table = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), 2 * DIMS + 4)
        return pa.array(net.probability(table.astype(np.float64)))

    return pooled.select("doc_id", F.arrow_udf(score, "double")("x").alias("score"))
