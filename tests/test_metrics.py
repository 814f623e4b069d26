import pytest
from pyspark.sql import functions as F

from ridgeline.operators.metric_log import compact_metrics, merge_metrics, read_metrics_table, winning_points
from ridgeline.plans import metrics as M

from oracle import assert_same, duck

CASES = [
    ("loss_curve", M.loss_curve, M.LOSS_CURVE_SQL, ["run_name", "step"]),
    ("epoch_mean_loss", M.epoch_mean_loss, M.EPOCH_MEAN_LOSS_SQL, ["run_name", "epoch"]),
    ("run_final_metrics", M.run_final_metrics, M.RUN_FINAL_METRICS_SQL, ["run_name"]),
    ("diverged_runs", M.diverged_runs, M.DIVERGED_RUNS_SQL, ["run_name"]),
    ("sweep_summary", M.sweep_summary, M.SWEEP_SUMMARY_SQL, ["setting_id"]),
    ("metric_log_quality", M.metric_log_quality, M.METRIC_LOG_QUALITY_SQL, ["run_name"]),
    ("merge_training_metrics", M.merge_training_metrics, M.MERGE_TRAINING_METRICS_SQL,
     ["run_name", "worker", "step", "metric"]),
    ("training_speed_by_workers", M.training_speed_by_workers, M.TRAINING_SPEED_SQL, ["setting_id"]),
    ("training_time_to_loss", M.training_time_to_loss, M.TRAINING_TIME_TO_LOSS_SQL, ["setting_id", "target"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, fn, sql, key):
    d = f"{data_root}/{scale}"
    assert_same(fn(spark, d), duck(d), sql, key)


SCHEMA = ("run_name STRING, setting_id BIGINT, worker INT, step BIGINT, epoch INT, metric STRING, "
          "value DOUBLE, logged_at TIMESTAMP")


def test_tie_rules(spark):
    import datetime
    t = datetime.datetime(2026, 3, 1, 12, 0, 0)
    later = t + datetime.timedelta(seconds=1)
    rows = [
        ("r", 1, 0, 0, 0, "loss", 1.0, t), ("r", 1, 0, 0, 0, "loss", 5.0, t),   # greater value wins
        ("r", 1, 0, 1, 0, "loss", 9.0, t), ("r", 1, 0, 1, 0, "loss", float("nan"), t),  # NaN above numbers
        ("r", 1, 0, 2, 0, "loss", None, t), ("r", 1, 0, 2, 0, "loss", -3.0, t),  # NULL below
        ("r", 1, 0, 3, 0, "loss", 9.0, t), ("r", 1, 0, 3, 0, "loss", 1.0, later),  # later wins
    ]
    got = {r.step: r.value for r in winning_points(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0] == 5.0 and got[1] != got[1] and got[2] == -3.0 and got[3] == 1.0


def test_merge_in_batches_and_rerun_is_stable(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/training_metrics.parquet")
    a, b, c = raw.randomSplit([0.3, 0.3, 0.4], seed=3)
    table = f"{tmp_dir}/metrics"
    for part in (a, b, c):
        merge_metrics(spark, part, table)
    once = read_metrics_table(spark, table)
    merge_metrics(spark, raw, table)
    again = read_metrics_table(spark, table)
    whole = winning_points(raw)
    key = ["run_name", "worker", "step", "metric"]
    for left in (once, again):
        diff = left.join(whole.select(*key, F.col("value").alias("v2"), F.col("logged_at").alias("t2")), key, "full") \
            .where(~F.col("value").eqNullSafe(F.col("v2")) | ~F.col("logged_at").eqNullSafe(F.col("t2")))
        assert diff.count() == 0
    assert once.count() == whole.count() == again.count()


def test_merge_rewrites_only_touched_runs(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/training_metrics.parquet")
    runs = sorted(r.run_name for r in raw.select("run_name").distinct().collect())
    table = f"{tmp_dir}/metrics"
    merge_metrics(spark, raw.where(F.col("run_name") != runs[-1]), table)
    merge_metrics(spark, raw.where(F.col("run_name") == runs[-1]), table)
    second = spark.read.parquet(f"{table}/data/v=1").select("run_name").distinct().collect()
    assert [r.run_name for r in second] == [runs[-1]]
    got = read_metrics_table(spark, table)
    want = winning_points(raw)
    assert got.count() == want.count()
    key = ["run_name", "worker", "step", "metric"]
    assert got.join(want.select(*key, F.col("value").alias("v")), key) \
        .where(~F.col("value").eqNullSafe(F.col("v"))).count() == 0


def test_merge_compacts_many_versions(spark, sf001, tmp_dir):
    raw = spark.read.parquet(f"{sf001}/training_metrics.parquet")
    table = f"{tmp_dir}/metrics"
    for part in raw.randomSplit([0.25] * 4, seed=1):
        merge_metrics(spark, part, table)
    compact_metrics(spark, table)
    assert read_metrics_table(spark, table).count() == winning_points(raw).count()


def test_numeric_looking_run_names_stay_text(spark, tmp_dir):
    import datetime
    t = datetime.datetime(2026, 3, 1)
    rows = [("007", 1, 0, 0, 0, "loss", 1.0, t), ("42", 1, 0, 0, 0, "loss", 2.0, t)]
    table = f"{tmp_dir}/metrics"
    merge_metrics(spark, spark.createDataFrame(rows, SCHEMA), table)
    merge_metrics(spark, spark.createDataFrame([("42", 1, 0, 1, 0, "loss", 3.0, t)], SCHEMA), table)
    got = sorted((r.run_name, r.step) for r in read_metrics_table(spark, table).collect())
    assert got == [("007", 0), ("42", 0), ("42", 1)]


def test_gaps_use_each_step_once_and_may_be_negative(spark):
    """Steps logged again, by another worker or out of order, against gaps counted by hand."""
    import datetime
    at = lambda seconds: datetime.datetime(2026, 3, 1) + datetime.timedelta(seconds=seconds)
    rows = [("r", 1, w, step, 0, "loss", value, at(t)) for w, step, value, t in [
        (0, 0, 1.0, 10), (1, 0, 1.0, 9), (0, 1, None, 12), (0, 1, 0.5, 900), (0, 2, float("nan"), 11.5), (0, 2, 1.0, 11.5),
        (0, 4, 1.0, 20)]] + [("r", 1, 0, 3, 0, "accuracy", 0.5, at(13)), ("one", 2, 0, 7, 0, "loss", 1.0, at(1))]
    gaps = M.step_gaps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.run_name, r.setting_id, r.gap) for r in gaps) == [("r", 1, -0.5), ("r", 1, 3.0)]
