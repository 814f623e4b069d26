"""Digit-image jobs: loading with quarantine, data-quality reports, and scoring,
evaluating and differentiating saved softmax models."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.convnet import LAYOUT
from ridgeline.functions.linear import N_CLASSES, N_FEATURES
from ridgeline.operators import scoring
from ridgeline.session import checkpoint, scratch_path
from ridgeline.sources import sinks
from ridgeline.sources.digits import check_images, compact_pixels, snapshot_arrays, snapshot_groups, vectors
from ridgeline.sources.tables import read_table

# --- reference SQL -------------------------------------------------------------------

VALID_IMAGES_SQL = """
SELECT image_id, split, label, pixels FROM digit_images
WHERE pixels IS NOT NULL AND len(pixels) = 784
  AND list_bool_and(list_transform(pixels, lambda v: v IS NOT NULL AND v BETWEEN 0 AND 255))
  AND label BETWEEN 0 AND 9 AND split IN ('train', 'test')
"""

LOAD_DIGIT_IMAGES_SQL = VALID_IMAGES_SQL

LOAD_DIGIT_VECTORS_SQL = f"""
SELECT image_id, split, label,
  list_transform(pixels, lambda v: v / 255.0) AS features,
  list_transform(range(10), lambda k: CASE WHEN k = label THEN 1.0 ELSE 0.0 END) AS one_hot
FROM ({VALID_IMAGES_SQL})
"""

CLASS_BALANCE_SQL = f"""
SELECT split, label, count(*) AS images,
  count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM ({VALID_IMAGES_SQL}) GROUP BY split, label
"""

DUPLICATE_IMAGES_ACROSS_SPLITS_SQL = f"""
WITH v AS ({VALID_IMAGES_SQL})
SELECT te.image_id AS test_id, list_sort(list(tr.image_id)) AS train_ids,
  bool_and(tr.label = te.label) AS labels_agree
FROM v te JOIN v tr ON te.pixels = tr.pixels AND te.split = 'test' AND tr.split = 'train'
GROUP BY te.image_id
"""


def _softmax_ctes(split: str, snapshots: str) -> str:
    """CTEs ``v`` (rows), ``px`` (pixel per row and feature), ``s`` (snapshots), ``z``
    (logit per snapshot, row and class) and ``r`` (prediction and log-sum-exp)."""
    return f"""
v AS (SELECT * FROM ({VALID_IMAGES_SQL}) WHERE split = '{split}'),
px AS (SELECT image_id, label, unnest(pixels) AS p, unnest(range(784)) AS f FROM v),
s AS (SELECT snapshot_id, run_name, step, weights, bias FROM model_snapshots WHERE {snapshots}),
dot AS (SELECT s.snapshot_id, px.image_id, px.label, c.k,
          sum(px.p / 255.0 * s.weights[10 * px.f + c.k + 1]) AS d
        FROM px CROSS JOIN s CROSS JOIN (SELECT unnest(range(10)) AS k) c
        GROUP BY s.snapshot_id, px.image_id, px.label, c.k),
z AS (SELECT dot.snapshot_id, image_id, label, k, d + s.bias[k + 1] AS z FROM dot JOIN s USING (snapshot_id)),
m AS (SELECT snapshot_id, image_id, max(z) AS m FROM z GROUP BY snapshot_id, image_id),
r AS (SELECT z.snapshot_id, z.image_id, any_value(z.label) AS label,
        min(z.k) FILTER (WHERE z.z = m.m) AS prediction,
        any_value(m.m) + ln(sum(exp(z.z - m.m))) AS lse,
        max(z.z) FILTER (WHERE z.k = z.label) AS zl
      FROM z JOIN m USING (snapshot_id, image_id) GROUP BY z.snapshot_id, z.image_id)"""


SCORE_SNAPSHOT_SOFTMAX_SQL = f"""
WITH {_softmax_ctes('test', 'snapshot_id = 22')}
SELECT r.image_id, r.label, list(exp(z.z - r.lse) ORDER BY z.k) AS probs,
  r.prediction::INT AS prediction, r.lse - r.zl AS loss
FROM r JOIN z USING (snapshot_id, image_id)
GROUP BY r.image_id, r.label, r.prediction, r.lse, r.zl
"""

HOLDOUT_LOSS_CURVE_SQL = f"""
WITH {_softmax_ctes('test', 'true')}
SELECT s.snapshot_id, s.run_name, s.step, count(*) AS images, avg(r.lse - r.zl) AS loss,
  avg(CASE WHEN r.prediction = r.label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM r JOIN s USING (snapshot_id) GROUP BY s.snapshot_id, s.run_name, s.step
"""

BEST_SNAPSHOT_PER_RUN_SQL = f"""
SELECT run_name, snapshot_id, step, loss, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY loss, step) AS rn
  FROM ({HOLDOUT_LOSS_CURVE_SQL})) WHERE rn = 1
"""

CONFUSION_MATRIX_SNAPSHOT_SQL = f"""
WITH {_softmax_ctes('test', 'snapshot_id = 22')}
SELECT label, prediction::INT AS prediction, count(*) AS images FROM r GROUP BY label, prediction
"""

_GRADIENT_CTES = _softmax_ctes('train', 'snapshot_id = 17') + """,
d AS (SELECT z.image_id, z.k, exp(z.z - r.lse) - CASE WHEN z.k = r.label THEN 1.0 ELSE 0.0 END AS d
      FROM z JOIN r USING (snapshot_id, image_id)),
n AS (SELECT count(*) AS n FROM v),
g AS (SELECT px.f AS feature, d.k AS class, sum(px.p / 255.0 * d.d) / any_value(n.n) AS grad
      FROM px JOIN d USING (image_id) CROSS JOIN n GROUP BY px.f, d.k
      UNION ALL
      SELECT -1, d.k, sum(d.d) / any_value(n.n) FROM d CROSS JOIN n GROUP BY d.k)"""

SOFTMAX_GRADIENT_SQL = f"""
WITH {_GRADIENT_CTES}
SELECT feature::INT AS feature, class::INT AS class, grad FROM g
"""

AVERAGE_SHARD_GRADIENTS_SQL = f"""
WITH {_GRADIENT_CTES}
SELECT feature::INT AS feature, class::INT AS class, grad,
  (SELECT count(DISTINCT image_id % 3) FROM v)::INT AS shards FROM g
"""

IMAGE_QUARANTINE_REPORT_SQL = """
SELECT split, reason, count(*) AS images FROM (
  SELECT split, CASE
    WHEN pixels IS NULL THEN 'null pixels'
    WHEN len(pixels) <> 784 THEN 'wrong length'
    WHEN NOT list_bool_and(list_transform(pixels, lambda v: v IS NOT NULL AND v BETWEEN 0 AND 255)) THEN 'out of range'
    WHEN label IS NULL THEN 'null label'
    WHEN label NOT BETWEEN 0 AND 9 THEN 'label out of range'
    WHEN split NOT IN ('train', 'test') THEN 'unknown split' END AS reason
  FROM digit_images) WHERE reason IS NOT NULL GROUP BY split, reason
"""

VALIDATE_LENET_PARAMS_SQL = """
WITH e(param_name, shape, n) AS (VALUES
  ('conv1/kernel', [5, 5, 1, 6], 150), ('conv1/bias', [6], 6),
  ('conv2/kernel', [5, 5, 6, 16], 2400), ('conv2/bias', [16], 16),
  ('dense1/kernel', [144, 120], 17280), ('dense1/bias', [120], 120),
  ('dense2/kernel', [120, 84], 10080), ('dense2/bias', [84], 84),
  ('dense3/kernel', [84, 10], 840), ('dense3/bias', [10], 10))
SELECT e.param_name, coalesce(len(p.param_values), 0)::BIGINT AS values,
  coalesce(p.shape = e.shape, false) AS shape_ok,
  coalesce(len(p.param_values), 0) = e.n AS count_ok,
  coalesce(list_bool_and(list_transform(p.param_values, lambda v: isfinite(v))), false) AS finite_ok
FROM e LEFT JOIN lenet_params p ON p.param_name = e.param_name
"""


# --- jobs ----------------------------------------------------------------------------

def images(spark: SparkSession, data_dir: str):
    return check_images(read_table(spark, data_dir, "digit_images"))


def load_digit_images(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Valid images of both splits; invalid rows written to quarantine with a reason.

    With ``output`` the train and test sets and the quarantine are written there.
    """
    checked = images(spark, data_dir)
    out = output or scratch_path(spark, "load_digit_images")
    sinks.write_part_files(checked.quarantine, f"{out}/quarantine")
    sinks.write_part_files(checked.valid, f"{out}/images", mode="overwrite")
    written = spark.read.parquet(f"{out}/images")
    return written.select("image_id", "split", "label", "pixels")


def load_digit_vectors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Scaled feature vectors with one-hot labels for the linear classifier."""
    checked = images(spark, data_dir)
    out = output or scratch_path(spark, "load_digit_vectors")
    sinks.write_part_files(checked.quarantine, f"{out}/quarantine")
    return vectors(checked.valid)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images per split and class, with each class's share of its split."""
    counts = images(spark, data_dir).valid.groupBy("split", "label").agg(F.count(F.lit(1)).alias("images"))
    return counts.select("split", "label", "images",
                         (F.col("images") / F.sum("images").over(Window.partitionBy("split"))).alias("share"))


def duplicate_images_across_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test images whose pixels equal a training image's, with those training ids.

    Training copies are first grouped by pixel content, so every test image joins at most
    one group row: many copies of one image never multiply into pairs. The groups are written
    first; the join then reads two plain shuffles, and adaptive execution can split the
    partition of an image that the test split repeats very often.
    """
    valid = images(spark, data_dir).valid
    h = F.xxhash64("pixels").alias("h")
    train = checkpoint(valid.where(F.col("split") == "train")
                       .groupBy(h, "pixels")
                       .agg(F.sort_array(F.collect_list("image_id")).alias("train_ids"),
                            F.min("label").alias("lo"), F.max("label").alias("hi")), "training_images")
    test = valid.where(F.col("split") == "test").select(
        F.col("image_id").alias("test_id"), "label", "pixels", h)
    return (test.join(train, ["h", "pixels"])
            .select("test_id", "train_ids",
                    ((F.col("lo") == F.col("label")) & (F.col("hi") == F.col("label"))).alias("labels_agree")))


def _snapshot(spark: SparkSession, data_dir: str, snapshot_id: int) -> np.ndarray:
    snaps = read_table(spark, data_dir, "model_snapshots").where(F.col("snapshot_id") == snapshot_id)
    found = snapshot_arrays(snaps)
    if snapshot_id not in found:
        raise ValueError(f"snapshot {snapshot_id} not found")
    return found[snapshot_id]


def score_snapshot_softmax(spark: SparkSession, data_dir: str, snapshot_id: int = 22) -> DataFrame:
    """Probabilities, predicted class and loss of valid test images under one snapshot."""
    theta = _snapshot(spark, data_dir, snapshot_id)
    test = compact_pixels(images(spark, data_dir).test)
    return scoring.score(test, theta).select("image_id", "label", "probs", "prediction", "loss")


def holdout_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean test loss and accuracy of every saved snapshot, per run and step."""
    snaps = read_table(spark, data_dir, "model_snapshots")
    test = compact_pixels(images(spark, data_dir).test)
    evaluated = reduce(DataFrame.union, [scoring.evaluate(test, models) for models in snapshot_groups(snaps)],
                       spark.createDataFrame([], "model_id BIGINT, images BIGINT, loss DOUBLE, accuracy DOUBLE"))
    meta = snaps.select("snapshot_id", "run_name", "step")
    return (meta.join(evaluated, meta["snapshot_id"] == evaluated["model_id"], "left")
            .select("snapshot_id", "run_name", "step",
                    F.coalesce("images", F.lit(0)).alias("images"), "loss", "accuracy"))


def best_snapshot_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved step with the lowest test loss per run (ties to the smaller step)."""
    curve = holdout_loss_curve(spark, data_dir)
    w = Window.partitionBy("run_name").orderBy("loss", "step")
    return (curve.select("*", F.row_number().over(w).alias("_rn")).where("_rn = 1")
            .select("run_name", "snapshot_id", "step", "loss", "accuracy"))


def confusion_matrix_snapshot(spark: SparkSession, data_dir: str, snapshot_id: int = 22) -> DataFrame:
    """Valid test images by true and predicted class under one snapshot."""
    scored = score_snapshot_softmax(spark, data_dir, snapshot_id)
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("images"))


def _feature_class(pos) -> tuple:
    n_w = N_FEATURES * N_CLASSES
    feature = F.when(pos < n_w, F.floor(pos / N_CLASSES)).otherwise(F.lit(-1)).cast("int")
    klass = F.when(pos < n_w, pos % N_CLASSES).otherwise(pos - n_w).cast("int")
    return feature.alias("feature"), klass.alias("class")


def softmax_gradient(spark: SparkSession, data_dir: str, snapshot_id: int = 17) -> DataFrame:
    """Full-batch gradient of the mean loss over valid training images at one snapshot."""
    theta = _snapshot(spark, data_dir, snapshot_id)
    train = compact_pixels(images(spark, data_dir).train)
    sums = scoring.gradient_sums(train, theta)
    return sums.select(*_feature_class(F.col("pos")), (F.col("grad_sum") / F.col("n")).alias("grad"))


def average_shard_gradients(spark: SparkSession, data_dir: str, snapshot_id: int = 17,
                            shards: int = 3) -> DataFrame:
    """Size-weighted mean of per-shard mean gradients (shard = image id mod ``shards``);
    equal to the full-batch gradient however the rows are sharded."""
    theta = _snapshot(spark, data_dir, snapshot_id)
    train = compact_pixels(images(spark, data_dir).train).withColumn(
        "shard", F.pmod(F.col("image_id"), F.lit(shards)))
    per_shard = scoring.gradient_sums(train, theta, group="shard").select(
        "grp", "n", "pos", (F.col("grad_sum") / F.col("n")).alias("g_s"))
    combined = per_shard.groupBy("pos").agg(
        (F.sum(F.col("n") * F.col("g_s")) / F.sum("n")).alias("grad"),
        F.count_distinct("grp").cast("int").alias("shards"))
    return combined.select(*_feature_class(F.col("pos")), "grad", "shards")


def validate_lenet_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored network parameters checked against the expected layer shapes."""
    expected = spark.createDataFrame(
        [(name, list(shape), int(np.prod(shape))) for name, shape in LAYOUT],
        "param_name STRING, expected ARRAY<INT>, expected_n BIGINT")
    params = read_table(spark, data_dir, "lenet_params").select("param_name", "shape", "param_values")
    n = F.coalesce(F.size("param_values").cast("bigint"), F.lit(0).cast("bigint"))
    finite = F.forall("param_values", lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return (expected.join(params, "param_name", "left")
            .select("param_name", n.alias("values"),
                    F.coalesce(F.col("shape") == F.col("expected"), F.lit(False)).alias("shape_ok"),
                    (n == F.col("expected_n")).alias("count_ok"),
                    F.coalesce(finite, F.lit(False)).alias("finite_ok")))


def image_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit images rejected by validation, counted per split and reason."""
    return images(spark, data_dir).quarantine.groupBy("split", "reason").agg(
        F.count(F.lit(1)).alias("images"))
