"""Local SGD with periodic averaging.

Every worker has its own share of the rows, in a partition of its own that stays cached. A
round is one Spark job with one task per worker: the task starts from the shared weights,
takes the round's steps on the worker's batches and returns its weights. The row-weighted
mean of the workers' weights starts the next round. A task holds one round of one worker's
rows, and only model-sized arrays reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import linear as LIN
from ridgeline.session import checkpoint


def by_worker(batches: DataFrame, examples: DataFrame, workers: int, local_steps: int) -> DataFrame:
    """``round, step, shard, label, pixels`` of layout rows, one cached partition per worker.

    Rows are in order of their round, so a job that filters on one round skips the cached
    blocks of all others. They are written first: that keeps the plan of every round short.
    """
    rows = (batches.join(examples.select("image_id", "label", "pixels"), "image_id")
            .select(F.floor(F.col("step") / local_steps).alias("round"), "step", "shard", "label", "pixels"))
    return (checkpoint(rows, "worker_rows")
            .repartitionByRange(workers, "shard").sortWithinPartitions("round", "step")
            .persist(StorageLevel.MEMORY_AND_DISK))


def _worker_steps(theta: np.ndarray, rate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("shard").to_numpy(), b.column("step").to_numpy(), b.column("label").to_numpy(),
                  LIN.pixel_bytes(b.column("pixels"))) for b in batches if b.num_rows]
        if not parts:
            return
        shard, step, label, pixels = (np.concatenate(column) for column in zip(*parts))
        for worker in np.unique(shard):
            own, loss = theta, 0.0
            for s in np.unique(step[shard == worker]):
                rows = (shard == worker) & (step == s)
                gradient, step_loss = LIN.gradient_sum(pixels[rows] / 255.0, label[rows], own)
                own, loss = own - rate * gradient / rows.sum(), loss + step_loss
            yield pa.RecordBatch.from_arrays(
                [pa.array([int((shard == worker).sum())]), pa.array([loss]), pa.array([own.tobytes()], pa.binary())],
                ["n", "loss", "theta"])

    return task


def average_round(rows: DataFrame, theta: np.ndarray, rate: float) -> tuple[np.ndarray, float]:
    """One round over the rows of :func:`by_worker` for that round: the averaged weights, and
    the mean loss of its rows, each taken before its step."""
    done = rows.mapInArrow(_worker_steps(theta, rate), "n BIGINT, loss DOUBLE, theta BINARY").collect()
    total = sum(w["n"] for w in done)
    return sum(w["n"] * np.frombuffer(w["theta"]) for w in done) / total, sum(w["loss"] for w in done) / total


for _module in (sys.modules[__name__], LIN):
    cloudpickle.register_pickle_by_value(_module)
