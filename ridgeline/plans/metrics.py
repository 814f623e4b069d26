"""Reports over the training-metric log: clean table, loss curves, run summaries and
log quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.metric_log import POINT, is_finite, merge_metrics, winning_points
from ridgeline.operators.ordering import group_medians
from ridgeline.session import checkpoint, scratch_path
from ridgeline.sources.tables import read_table

# --- reference SQL -------------------------------------------------------------------

WINNING_POINTS_SQL = """
SELECT run_name, setting_id, worker, step, epoch, metric, value, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_name, worker, step, metric
    ORDER BY logged_at DESC, value DESC NULLS LAST, setting_id DESC, epoch DESC) AS rn
  FROM training_metrics) WHERE rn = 1
"""

LOSS_CURVE_SQL = f"""
SELECT run_name, step, count(value) AS workers, avg(value) AS loss
FROM ({WINNING_POINTS_SQL}) WHERE metric = 'loss' GROUP BY run_name, step
"""

EPOCH_MEAN_LOSS_SQL = f"""
SELECT run_name, epoch, count(value) AS points, avg(value) AS mean_loss
FROM ({WINNING_POINTS_SQL}) WHERE metric = 'loss' GROUP BY run_name, epoch
"""

RUN_FINAL_METRICS_SQL = f"""
WITH w AS ({WINNING_POINTS_SQL}),
last AS (SELECT run_name, max(setting_id) AS setting_id, max(step) AS last_step FROM w GROUP BY run_name),
acc_step AS (SELECT run_name, max(step) AS s FROM w WHERE metric = 'accuracy' AND value IS NOT NULL GROUP BY run_name),
fl AS (SELECT w.run_name, avg(value) AS final_loss FROM w JOIN last USING (run_name)
       WHERE metric = 'loss' AND step = last_step GROUP BY w.run_name),
fa AS (SELECT w.run_name, avg(value) AS final_accuracy FROM w JOIN acc_step USING (run_name)
       WHERE metric = 'accuracy' AND step = s GROUP BY w.run_name),
rs AS (SELECT run_name, bool_or(n >= 2) AS restarted FROM (
         SELECT run_name, worker, step, metric, count(*) AS n FROM (SELECT DISTINCT * FROM training_metrics)
         GROUP BY ALL) GROUP BY run_name)
SELECT run_name, setting_id, last_step, final_loss, final_accuracy, restarted
FROM last LEFT JOIN fl USING (run_name) LEFT JOIN fa USING (run_name) LEFT JOIN rs USING (run_name)
"""

DIVERGED_RUNS_SQL = f"""
WITH w AS (SELECT * FROM ({WINNING_POINTS_SQL}) WHERE metric = 'loss'),
nan AS (SELECT run_name, max(setting_id) AS setting_id, min(step) AS first_nan_step FROM w
        WHERE isnan(value) GROUP BY run_name)
SELECT nan.run_name, nan.setting_id, first_nan_step,
  (SELECT max(step) FROM w WHERE w.run_name = nan.run_name AND w.step < first_nan_step
     AND value IS NOT NULL AND isfinite(value)) AS last_finite_step
FROM nan
"""

SWEEP_SUMMARY_SQL = f"""
WITH f AS (SELECT run_name, setting_id, final_loss FROM ({RUN_FINAL_METRICS_SQL}))
SELECT s.setting_id, s.model, s.mode, s.workers, s.batch_size,
  count(f.run_name) AS runs,
  count(f.run_name) FILTER (WHERE isfinite(f.final_loss)) AS finite_runs,
  avg(f.final_loss) FILTER (WHERE isfinite(f.final_loss)) AS mean_final_loss,
  min(f.final_loss) FILTER (WHERE isfinite(f.final_loss)) AS min_final_loss
FROM run_settings s LEFT JOIN f ON f.setting_id = s.setting_id
GROUP BY s.setting_id, s.model, s.mode, s.workers, s.batch_size
"""

METRIC_LOG_QUALITY_SQL = """
WITH raw AS (SELECT run_name, count(*) AS raw_rows,
                    count(*) FILTER (WHERE value IS NULL) AS null_values,
                    count(*) FILTER (WHERE isnan(value)) AS nan_values
             FROM training_metrics GROUP BY run_name),
d AS (SELECT run_name, worker, step, metric, count(*) AS versions
      FROM (SELECT DISTINCT * FROM training_metrics) GROUP BY ALL),
p AS (SELECT run_name, sum(versions) AS distinct_rows, count(*) AS points,
             count(*) FILTER (WHERE versions >= 2) AS relogged_points FROM d GROUP BY run_name)
SELECT run_name, raw_rows, raw_rows - distinct_rows AS exact_repeats, points, relogged_points,
       null_values, nan_values
FROM raw JOIN p USING (run_name)
"""

MERGE_TRAINING_METRICS_SQL = WINNING_POINTS_SQL

TRAINING_SPEED_SQL = """
WITH done AS (SELECT run_name, max(setting_id) OVER (PARTITION BY run_name) AS setting_id, step, logged_at
              FROM training_metrics WHERE metric = 'loss'),
s AS (SELECT run_name, setting_id, step, epoch_us(min(logged_at)) AS t FROM done GROUP BY ALL),
pace AS (SELECT b.run_name, b.setting_id, median((b.t - a.t) / 1e6) AS pace
         FROM s a JOIN s b ON a.run_name = b.run_name AND b.step = a.step + 1 GROUP BY ALL),
mean AS (SELECT r.setting_id, model, mode, workers, batch_size, count(pace) AS runs, avg(pace) AS step_seconds
         FROM run_settings r LEFT JOIN pace ON pace.setting_id = r.setting_id
         GROUP BY r.setting_id, model, mode, workers, batch_size),
speed AS (SELECT *, CASE WHEN step_seconds > 0 THEN workers * batch_size / step_seconds END AS images_per_second FROM mean)
SELECT *, images_per_second / (SELECT o.images_per_second FROM speed o WHERE o.workers = 1 AND o.model = speed.model
    AND o.mode = speed.mode AND o.batch_size = speed.batch_size ORDER BY o.setting_id LIMIT 1) AS speedup
FROM speed
"""

TRAINING_TIME_TO_LOSS_SQL = f"""
WITH l AS (SELECT run_name, epoch, avg(value) AS mean_loss, max(step) + 1 AS steps
           FROM ({WINNING_POINTS_SQL}) WHERE metric = 'loss' GROUP BY run_name, epoch),
s AS (SELECT run_name, step, max(setting_id) AS setting_id, epoch_us(min(logged_at)) AS t
      FROM training_metrics WHERE metric = 'loss' GROUP BY run_name, step),
pace AS (SELECT a.run_name, max(b.setting_id) AS setting_id, median((b.t - a.t) / 1e6) AS pace
         FROM s a JOIN s b ON a.run_name = b.run_name AND b.step = a.step + 1 GROUP BY a.run_name),
goal AS (SELECT unnest([1.5, 1.0, 0.5])::DOUBLE AS target),
r AS (SELECT pace.setting_id, target, pace, (SELECT arg_min(steps, epoch) FROM l
        WHERE l.run_name = pace.run_name AND NOT isnan(mean_loss) AND mean_loss <= target) AS steps FROM pace, goal),
m AS (SELECT setting_id, target, count(*) AS runs, count(steps) AS reached,
             median(coalesce(steps, 1e300)) AS median_steps, median(coalesce(steps * pace, 1e300)) AS median_seconds
      FROM r GROUP BY setting_id, target)
SELECT c.setting_id, model, mode, workers, batch_size, goal.target, coalesce(runs, 0) AS runs, coalesce(reached, 0) AS reached,
       CASE WHEN median_steps < 1e200 THEN median_steps END AS median_steps,
       CASE WHEN median_seconds < 1e200 THEN median_seconds END AS median_seconds
FROM run_settings c CROSS JOIN goal LEFT JOIN m ON m.setting_id = c.setting_id AND m.target = goal.target
"""


# --- jobs ----------------------------------------------------------------------------

def _winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return winning_points(read_table(spark, data_dir, "training_metrics"))


def merge_training_metrics(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the raw metric log into a clean, run-partitioned metrics table."""
    target = table or scratch_path(spark, "merge_training_metrics")
    return merge_metrics(spark, read_table(spark, data_dir, "training_metrics"), target)


def loss_curve_of(winners: DataFrame) -> DataFrame:
    return (winners.where(F.col("metric") == "loss").groupBy("run_name", "step")
            .agg(F.count("value").alias("workers"), F.avg("value").alias("loss")))


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean loss over workers per run and step."""
    return loss_curve_of(_winners(spark, data_dir))


def epoch_mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training loss per run and epoch."""
    return (_winners(spark, data_dir).where(F.col("metric") == "loss")
            .groupBy("run_name", "epoch")
            .agg(F.count("value").alias("points"), F.avg("value").alias("mean_loss")))


def per_step_means(winners: DataFrame) -> DataFrame:
    """``run_name, step, metric, setting_id, mean, values``: workers' mean per step."""
    return (winners.groupBy("run_name", "step", "metric")
            .agg(F.max("setting_id").alias("setting_id"), F.avg("value").alias("mean"),
                 F.count("value").alias("values")))


def run_final_metrics_of(raw: DataFrame) -> DataFrame:
    """Last step, final loss and accuracy, and whether the run was restarted.

    Winning points are reduced once to one row per run, step and metric; every summary
    column is then an aggregate over that table, with ``max_by`` picking the value at the
    step that matters. Only the restart flag needs a second pass (distinct raw rows).
    """
    steps = per_step_means(winning_points(raw))
    loss = F.col("metric") == "loss"
    acc = (F.col("metric") == "accuracy") & (F.col("values") > 0)
    per_run = steps.groupBy("run_name").agg(
        F.max("setting_id").alias("setting_id"),
        F.max("step").alias("last_step"),
        F.max(F.when(loss, F.col("step"))).alias("_loss_step"),
        F.max_by(F.when(loss, F.col("mean")), F.when(loss, F.col("step"))).alias("_loss_at"),
        F.max_by(F.when(acc, F.col("mean")), F.when(acc, F.col("step"))).alias("final_accuracy"))
    restarted = (raw.distinct().groupBy(*POINT).agg(F.count(F.lit(1)).alias("_versions"))
                 .groupBy("run_name").agg(F.max(F.col("_versions") >= 2).alias("restarted")))
    return (per_run.join(restarted, "run_name", "left")
            .select("run_name", "setting_id", "last_step",
                    F.when(F.col("_loss_step") == F.col("last_step"), F.col("_loss_at")).alias("final_loss"),
                    "final_accuracy", "restarted"))


def run_final_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per training run."""
    return run_final_metrics_of(read_table(spark, data_dir, "training_metrics"))


def diverged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose loss became NaN: first NaN step and the last finite step before it.

    Loss points are first reduced to one row per run and step (any NaN, any finite value);
    the first NaN step per run is then joined back to that much smaller table only.
    """
    loss = _winners(spark, data_dir).where(F.col("metric") == "loss")
    steps = loss.groupBy("run_name", "step").agg(
        F.max("setting_id").alias("setting_id"),
        F.max(F.isnan("value")).alias("has_nan"),
        F.max(is_finite(F.col("value"))).alias("has_finite"))
    nan = (steps.where("has_nan").groupBy("run_name")
           .agg(F.max("setting_id").alias("setting_id"), F.min("step").alias("first_nan_step")))
    last_finite = (steps.where("has_finite").join(nan.select("run_name", "first_nan_step"), "run_name")
                   .where(F.col("step") < F.col("first_nan_step"))
                   .groupBy("run_name").agg(F.max("step").alias("last_finite_step")))
    return (nan.join(last_finite, "run_name", "left")
            .select("run_name", "setting_id", "first_nan_step", "last_finite_step"))


def sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per configuration and their final losses; settings without runs show 0."""
    settings = read_table(spark, data_dir, "run_settings")
    finals = run_final_metrics_of(read_table(spark, data_dir, "training_metrics"))
    finite = is_finite(F.col("final_loss"))
    joined = settings.join(finals.select("run_name", "setting_id", "final_loss"), "setting_id", "left")
    return (joined.groupBy("setting_id", "model", "mode", "workers", "batch_size")
            .agg(F.count("run_name").alias("runs"),
                 F.count(F.when(finite, 1)).alias("finite_runs"),
                 F.avg(F.when(finite, F.col("final_loss"))).alias("mean_final_loss"),
                 F.min(F.when(finite, F.col("final_loss"))).alias("min_final_loss")))


def metric_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: raw rows, exact repeats, points, re-logged points, NULL and NaN values."""
    raw = read_table(spark, data_dir, "training_metrics")
    counts = raw.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.isnan("value"), 1)).alias("nan_values"))
    per_point = raw.distinct().groupBy(*POINT).agg(F.count(F.lit(1)).alias("_versions"))
    points = per_point.groupBy("run_name").agg(
        F.sum("_versions").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.col("_versions") >= 2, 1)).alias("relogged_points"))
    return (counts.join(points, "run_name")
            .select("run_name", "raw_rows",
                    (F.col("raw_rows") - F.col("_distinct_rows")).alias("exact_repeats"),
                    "points", "relogged_points", "null_values", "nan_values"))


def step_gaps(raw: DataFrame) -> DataFrame:
    """``run_name, setting_id, gap``: seconds between the first loss rows of consecutive steps.

    A gap is negative where a later step was logged first. Each step's time is sent to its own
    number and the next, so steps meet in one aggregation, whatever a run's length.
    """
    done = raw.where(F.col("metric") == "loss").groupBy("run_name", "step").agg(
        F.min("logged_at").alias("at"), F.max("setting_id").alias("setting_id"))
    ends = done.select("run_name", "setting_id", F.explode(F.array(
        F.struct("step", F.col("at").alias("end"), F.lit(None).cast("timestamp").alias("start")),
        F.struct((F.col("step") + 1).alias("step"), F.lit(None).cast("timestamp").alias("end"), F.col("at").alias("start")))).alias("e"))
    met = ends.groupBy("run_name", "e.step").agg(F.max("setting_id").alias("setting_id"), F.max("e.start").alias("start"), F.max("e.end").alias("end"))
    return (met.where("start is not null and end is not null")
            .select("run_name", "setting_id", ((F.unix_micros("end") - F.unix_micros("start")) / F.lit(1e6)).alias("gap")))


def run_paces(raw: DataFrame) -> DataFrame:
    """``run_name, setting_id, median``: each run's median time per step, in seconds. Runs without
    two consecutive steps have none."""
    gaps = checkpoint(step_gaps(raw), "step_gaps")
    return gaps.groupBy("run_name").agg(F.max("setting_id").alias("setting_id")).join(group_medians(gaps, "run_name", "gap"), "run_name")


def training_speed_by_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each configuration trains: the mean over its runs of the median time per step,
    images per second, and the speed-up over the same configuration with one worker."""
    runs = run_paces(read_table(spark, data_dir, "training_metrics"))
    paces = runs.groupBy("setting_id").agg(F.count("median").alias("runs"), F.avg("median").alias("step_seconds"))
    settings = read_table(spark, data_dir, "run_settings").select("setting_id", "model", "mode", "workers", "batch_size")
    rate = F.when(F.col("step_seconds") > 0, F.col("workers") * F.col("batch_size") / F.col("step_seconds"))
    speed = (settings.join(paces, "setting_id", "left").withColumn("runs", F.coalesce("runs", F.lit(0)).cast("bigint"))
             .withColumn("images_per_second", rate))
    alone = speed.where("workers = 1").groupBy("model", "mode", "batch_size").agg(F.min_by("images_per_second", "setting_id").alias("alone"))
    return speed.join(alone, ["model", "mode", "batch_size"], "left").select(
        *settings.columns, "runs", "step_seconds", "images_per_second", (F.col("images_per_second") / F.col("alone")).alias("speedup"))


def steps_to_targets(winners: DataFrame, targets: list[float]) -> DataFrame:
    """``run_name, target, steps``: steps a run took until the end of its first epoch with a mean loss
    at or below each target; null where it has none."""
    epochs = winners.where(F.col("metric") == "loss").groupBy("run_name", "epoch").agg(
        F.avg("value").alias("loss"), (F.max("step") + 1).alias("steps"))
    first = [F.struct(F.lit(float(t)).alias("target"), F.min_by("steps", F.when(F.col("loss") <= t, F.col("epoch"))).alias("steps")) for t in targets]
    return epochs.groupBy("run_name").agg(F.array(*first).alias("t")).select("run_name", F.explode("t").alias("t")).select("run_name", "t.*")


def training_time_to_loss(spark: SparkSession, data_dir: str, targets: tuple[float, ...] = (1.5, 1.0, 0.5)) -> DataFrame:
    """Steps and seconds each configuration needs to reach given losses, as medians over its runs.

    A run that misses a target counts as infinitely slow, so a configuration where most runs miss
    it has no median. This weighs fast steps against steps that learn much.
    """
    raw = read_table(spark, data_dir, "training_metrics")
    runs = run_paces(raw).join(steps_to_targets(winning_points(raw), list(targets)), "run_name")
    never = F.lit(float("inf"))
    runs = checkpoint(runs.select(F.struct("setting_id", "target").alias("goal"), "steps",
                                  F.coalesce(F.col("steps").cast("double"), never).alias("all_steps"),
                                  F.coalesce(F.col("steps") * F.col("median"), never).alias("seconds")), "runs_to_targets")
    known = lambda column, name: (group_medians(runs, "goal", column)
                                  .select("goal", F.when(F.col("median") < never, F.col("median")).alias(name)))
    found = (runs.groupBy("goal").agg(F.count(F.lit(1)).alias("runs"), F.count("steps").alias("reached"))
             .join(known("all_steps", "median_steps"), "goal").join(known("seconds", "median_seconds"), "goal")
             .select("goal.*", "runs", "reached", "median_steps", "median_seconds"))
    settings = read_table(spark, data_dir, "run_settings").select(
        "setting_id", "model", "mode", "workers", "batch_size", F.explode(F.array(*[F.lit(float(t)) for t in targets])).alias("target"))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("bigint").alias(column)
    return settings.join(found, ["setting_id", "target"], "left").select(
        "setting_id", "model", "mode", "workers", "batch_size", "target", count("runs"), count("reached"), "median_steps", "median_seconds")
