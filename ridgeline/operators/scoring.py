"""Model scoring, evaluation and full-batch gradients as Arrow-batched Spark tasks.

Images stream through ``mapInArrow`` in record batches; each batch becomes one NumPy
matrix, so the per-row cost is a slice of a matrix product. Model parameters are small
(7,850 values for softmax regression, 30,986 for the network) and travel inside the task
closure, which Spark broadcasts with the task.

Evaluations and gradients are reduced map-side: every task emits one row per model (or
group) with counts and sums, never one row per image, and Spark adds those up.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import convnet as CNN
from ridgeline.functions import linear as LIN


def _list_array(matrix: np.ndarray) -> pa.Array:
    n, k = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.float64()))


def _chunk(kind: str, chunk: int | None) -> int:
    """Rows per NumPy block: the network's patch matrices are ~25x the image size."""
    return chunk or (1024 if kind == "softmax" else 128)


def _model_logits(kind: str, theta: np.ndarray, px: pa.Array) -> np.ndarray:
    x = LIN.pixel_matrix(px)
    if kind == "softmax":
        return LIN.logits(x, theta)
    return CNN.forward(theta, x.reshape(-1, 28, 28))


def score(images: DataFrame, theta: np.ndarray, kind: str = "softmax", chunk: int | None = None) -> DataFrame:
    """Per image: class probabilities, predicted class and loss (NULL without a label).

    ``images`` carries ``image_id, split, label, pixels`` (valid rows).
    """
    chunk = _chunk(kind, chunk)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            for start in range(0, rb.num_rows, chunk):
                part = rb.slice(start, chunk)
                z = _model_logits(kind, theta, part.column("pixels"))
                logp, _ = LIN.log_softmax(z)
                labels = part.column("label").to_numpy(zero_copy_only=False)
                has = ~np.isnan(labels.astype(np.float64))
                lab = np.where(has, labels, 0).astype(np.int64)
                loss = np.where(has, -logp[np.arange(len(lab)), lab], np.nan)
                yield pa.RecordBatch.from_arrays(
                    [part.column("image_id"), part.column("split"), part.column("label"),
                     _list_array(np.exp(logp)), pa.array(LIN.first_argmax(z).astype(np.int32)),
                     pa.array(loss, mask=~has)],
                    names=["image_id", "split", "label", "probs", "prediction", "loss"])

    schema = ("image_id BIGINT, split STRING, label INT, probs ARRAY<DOUBLE>, prediction INT, "
              "loss DOUBLE")
    return images.select("image_id", "split", "label", "pixels").mapInArrow(task, schema)


def evaluate(images: DataFrame, models: dict[int, np.ndarray], kind: str = "softmax",
             chunk: int | None = None) -> DataFrame:
    """``model_id, images, loss, accuracy`` of every model over all rows of ``images``.

    Each batch of images is read once and scored against every model in turn.
    """
    chunk = _chunk(kind, chunk)
    ids = np.array(sorted(models), dtype=np.int64)
    stacked = np.stack([models[i] for i in ids])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        loss = np.zeros(len(ids))
        correct = np.zeros(len(ids), dtype=np.int64)
        for rb in batches:
            for start in range(0, rb.num_rows, chunk):
                part = rb.slice(start, chunk)
                y = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
                x = LIN.pixel_matrix(part.column("pixels"))
                n += len(y)
                for m in range(len(ids)):
                    if kind == "softmax":
                        z = LIN.logits(x, stacked[m])
                    else:
                        z = CNN.forward(stacked[m], x.reshape(-1, 28, 28))
                    loss[m] += LIN.row_losses(z, y).sum()
                    correct[m] += int((LIN.first_argmax(z) == y).sum())
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.full(len(ids), n, dtype=np.int64)), pa.array(loss),
                 pa.array(correct)], names=["model_id", "n", "loss_sum", "correct"])

    partial = images.select("label", "pixels").mapInArrow(
        task, "model_id BIGINT, n BIGINT, loss_sum DOUBLE, correct BIGINT")
    return (partial.groupBy("model_id")
            .agg(F.sum("n").alias("images"), F.sum("loss_sum").alias("_loss"), F.sum("correct").alias("_ok"))
            .select("model_id", "images", (F.col("_loss") / F.col("images")).alias("loss"),
                    (F.col("_ok") / F.col("images")).alias("accuracy")))


def gradient_sums(images: DataFrame, theta: np.ndarray, kind: str = "softmax",
                  group: str | None = None, chunk: int | None = None) -> DataFrame:
    """Per group: row count, loss sum and the element-wise sum of per-row gradients.

    Returns ``grp, n, loss_sum, pos, grad_sum`` with one row per group and parameter
    index. Each task adds up its own rows first, then Spark sums the task partials by
    ``(grp, pos)``.
    """
    chunk = _chunk(kind, chunk)
    gcol = F.col(group).cast("bigint") if group else F.lit(0).cast("bigint")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[int, list] = {}
        for rb in batches:
            grp = rb.column("grp").to_numpy(zero_copy_only=False)
            for gv in np.unique(grp):
                sel = pa.array(grp == gv)
                sub = rb.filter(sel)
                for start in range(0, sub.num_rows, chunk):
                    part = sub.slice(start, chunk)
                    y = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
                    x = LIN.pixel_matrix(part.column("pixels"))
                    if kind == "softmax":
                        g, l_sum = LIN.gradient_sum(x, y, theta)
                    else:
                        g, l_sum = CNN.gradient_sum(theta, x.reshape(-1, 28, 28), y)
                    slot = acc.setdefault(int(gv), [0, 0.0, np.zeros_like(theta)])
                    slot[0] += len(y)
                    slot[1] += l_sum
                    slot[2] += g
        for gv, (n, l_sum, g) in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([gv], pa.int64()), pa.array([n], pa.int64()), pa.array([l_sum]),
                 _list_array(g.reshape(1, -1))], names=["grp", "n", "loss_sum", "grad"])

    partial = (images.select(gcol.alias("grp"), "label", "pixels")
               .mapInArrow(task, "grp BIGINT, n BIGINT, loss_sum DOUBLE, grad ARRAY<DOUBLE>"))
    # Counts and losses travel with each element, so that the Python pass runs once.
    return (partial.select("grp", "n", "loss_sum", F.posexplode("grad").alias("pos", "g"))
            .groupBy("grp", "pos").agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"), F.sum("g").alias("grad_sum"))
            .select("grp", "n", "loss_sum", "pos", "grad_sum"))


for _module in (sys.modules[__name__], LIN, CNN):
    cloudpickle.register_pickle_by_value(_module)
