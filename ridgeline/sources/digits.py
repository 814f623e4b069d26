"""Digit images: validation with quarantine, scaled feature vectors, saved models.

An image row is valid when ``pixels`` holds exactly 28 x 28 = 784 values, each 0-255, the
label is 0-9 and the split is ``train`` or ``test``. Other rows go to quarantine with the
first reason that applies. Repeated images under other ids are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.convnet import LAYOUT
from ridgeline.functions.linear import N_CLASSES, N_FEATURES

HEIGHT = WIDTH = 28


@dataclass
class DigitImages:
    valid: DataFrame
    quarantine: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.valid.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.valid.where(F.col("split") == "test")


def check_images(images: DataFrame, height: int = HEIGHT, width: int = WIDTH) -> DigitImages:
    """Split an image table into valid rows (columns unchanged) and quarantined rows."""
    px = F.col("pixels")
    reason = (F.when(px.isNull(), F.lit("null pixels"))
              .when(F.size(px) != height * width, F.lit("wrong length"))
              .when(~F.forall(px, lambda v: v.isNotNull() & (v >= 0) & (v <= 255)), F.lit("out of range"))
              .when(F.col("label").isNull(), F.lit("null label"))
              .when((F.col("label") < 0) | (F.col("label") > 9), F.lit("label out of range"))
              .when(~F.col("split").isin("train", "test"), F.lit("unknown split")))
    tagged = images.select("image_id", "split", "label", "pixels", reason.alias("reason"))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("image_id", "split", "label", "reason")
    return DigitImages(valid=valid, quarantine=quarantine)


def vectors(valid: DataFrame) -> DataFrame:
    """Scaled features (``pixels / 255`` as double) and a one-hot label vector."""
    return valid.select(
        "image_id", "split", "label",
        F.transform("pixels", lambda v: v.cast("double") / F.lit(255.0)).alias("features"),
        F.transform(F.sequence(F.lit(0), F.lit(N_CLASSES - 1)),
                    lambda k: F.when(k == F.col("label"), F.lit(1.0)).otherwise(F.lit(0.0))).alias("one_hot"))


def compact_pixels(valid: DataFrame) -> DataFrame:
    """Pixels as 16-bit integers: half the bytes to move into Python tasks."""
    return valid.withColumn("pixels", F.col("pixels").cast("array<smallint>"))


def snapshot_groups(snapshots: DataFrame, size: int = 256) -> Iterator[dict[int, np.ndarray]]:
    """All saved softmax models in groups of about ``size`` (16 MB), split by hash of the id."""
    groups = max(1, -(-snapshots.count() // size))
    for g in range(groups):
        models = snapshot_arrays(snapshots.where(F.pmod(F.xxhash64("snapshot_id"), F.lit(groups)) == g))
        if models:
            yield models


def snapshot_arrays(snapshots: DataFrame) -> dict[int, np.ndarray]:
    """Saved softmax models (7,850 values each) as flat parameter vectors keyed by snapshot id."""
    out = {}
    for r in snapshots.select("snapshot_id", "weights", "bias").collect():
        w = np.asarray(r["weights"], dtype=np.float64)
        b = np.asarray(r["bias"], dtype=np.float64)
        if w.size != N_FEATURES * N_CLASSES or b.size != N_CLASSES:
            raise ValueError(f"snapshot {r['snapshot_id']} has {w.size} weights and {b.size} biases")
        out[int(r["snapshot_id"])] = np.concatenate([w, b])
    return out


def lenet_arrays(params: DataFrame) -> np.ndarray:
    """Stored network parameters as one flat vector in layer order, shapes checked."""
    rows = {r["param_name"]: r for r in params.select("param_name", "shape", "param_values").collect()}
    parts = []
    for name, shape in LAYOUT:
        if name not in rows:
            raise ValueError(f"parameter {name} is missing")
        r = rows[name]
        if tuple(r["shape"]) != shape or len(r["param_values"]) != int(np.prod(shape)):
            raise ValueError(f"parameter {name} has shape {r['shape']}, expected {list(shape)}")
        parts.append(np.asarray(r["param_values"], dtype=np.float64))
    return np.concatenate(parts)
