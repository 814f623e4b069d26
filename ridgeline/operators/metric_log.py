"""Training-metric logs: resolving re-logged points and merging logs into a clean table.

A *point* is ``(run_name, worker, step, metric)``. A point may be logged several times:
exact resends, and runs restarted from a checkpoint that log a stretch of steps again
with other values and later times. The row with the greatest ``logged_at`` wins; ties go
to the greater value, with NaN above every number and NULL below. Choosing the winner is
a ``max`` over a struct ordered that way, so it is associative and commutative: merging a
log in any split into batches, or merging the same rows twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.sources import sinks

POINT = ["run_name", "worker", "step", "metric"]
COLUMNS = ["run_name", "setting_id", "worker", "step", "epoch", "metric", "value", "logged_at"]


def winning_points(raw: DataFrame) -> DataFrame:
    """One row per point: the winning raw row, all columns unchanged.

    Spark orders doubles with NaN above every number, and a struct with a NULL field
    below one without, which is exactly the tie rule. ``setting_id`` and ``epoch`` only
    break ties between rows that agree on time and value, to keep the result
    deterministic. The aggregation combines map-side, so a hot run costs no more than
    its number of points.
    """
    best = F.max(F.struct("logged_at", "value", "setting_id", "epoch")).alias("_w")
    return (raw.groupBy(*POINT).agg(best)
            .select("run_name", F.col("_w.setting_id").alias("setting_id"), "worker", "step",
                    F.col("_w.epoch").alias("epoch"), "metric", F.col("_w.value").alias("value"),
                    F.col("_w.logged_at").alias("logged_at")))


def is_finite(value) -> F.Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


MANIFEST_SCHEMA = "run_name STRING, version INT"
TABLE_SCHEMA = ("run_name STRING, setting_id BIGINT, worker INT, step BIGINT, epoch INT, metric STRING, "
                "value DOUBLE, logged_at TIMESTAMP")


def _manifest(spark: SparkSession, table: str, version: int) -> DataFrame:
    """Which version's data holds each run: one row per run."""
    return spark.read.parquet(f"{table}/_manifest/v={version}")


def _read_version(spark: SparkSession, table: str, version: int, manifest: DataFrame) -> DataFrame:
    # An explicit schema keeps run_name a string even when run names look like numbers.
    data = spark.read.schema(TABLE_SCHEMA).parquet(f"{table}/data/v={version}")
    runs = manifest.where(F.col("version") == version).select("run_name")
    # A semi-join on the partition column: Spark prunes the other runs' folders.
    return data.join(runs, "run_name", "left_semi").select(*COLUMNS)


def read_metrics_table(spark: SparkSession, table: str) -> DataFrame | None:
    """Latest complete version of a merged metrics table, or None if never written."""
    version = sinks.latest_progress(spark, f"{table}/_versions", "version")
    if version is None:
        return None
    manifest = _manifest(spark, table, version)
    versions = sorted(r[0] for r in manifest.select("version").distinct().collect())
    parts = [_read_version(spark, table, v, manifest) for v in versions]
    if not parts:
        return spark.createDataFrame([], TABLE_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def merge_metrics(spark: SparkSession, updates: DataFrame, table: str) -> DataFrame:
    """Upsert raw metric rows into the table at ``table``, one row per point.

    The table is partitioned by ``run_name`` and versioned. A merge rewrites only the runs
    that ``updates`` touches: their current rows plus the updates are resolved into a new
    version's data folder, and a new manifest points those runs at it while every other
    run keeps pointing at the version that already holds it. The version number is
    recorded last, so a merge that fails half-way leaves the previous table in place.
    Merging the same rows again produces identical content. After many merges,
    :func:`compact_metrics` brings all runs together again.
    """
    updates = updates.select(*COLUMNS)
    touched = updates.select("run_name").distinct()
    version = sinks.latest_progress(spark, f"{table}/_versions", "version")
    if version is None:
        return _write_version(spark, table, 0, updates, touched, spark.createDataFrame([], MANIFEST_SCHEMA))
    current = read_metrics_table(spark, table).join(touched, "run_name", "left_semi")
    kept = _manifest(spark, table, version).join(touched, "run_name", "left_anti")
    return _write_version(spark, table, version + 1, current.unionByName(updates), touched, kept)


def compact_metrics(spark: SparkSession, table: str) -> DataFrame | None:
    """Rewrite all runs of a merged table into one new version, for faster reads."""
    version = sinks.latest_progress(spark, f"{table}/_versions", "version")
    if version is None:
        return None
    runs = _manifest(spark, table, version).select("run_name")
    return _write_version(spark, table, version + 1, read_metrics_table(spark, table), runs,
                          spark.createDataFrame([], MANIFEST_SCHEMA))


def _write_version(spark: SparkSession, table: str, version: int, rows: DataFrame, runs: DataFrame,
                   kept: DataFrame) -> DataFrame:
    # Rebalancing gathers each run's rows into few files and splits the runs that are large.
    (winning_points(rows).hint("rebalance", "run_name").write.mode("overwrite").partitionBy("run_name")
     .parquet(f"{table}/data/v={version}"))
    (kept.unionByName(runs.select("run_name", F.lit(version).cast("int").alias("version")))
     .write.mode("overwrite").parquet(f"{table}/_manifest/v={version}"))
    spark.createDataFrame([(version,)], "version INT").write.mode("append").parquet(f"{table}/_versions")
    return read_metrics_table(spark, table)
