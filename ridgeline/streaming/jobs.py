"""Structured Streaming versions of the ingestion and counting jobs.

Sources are folders (or glob patterns) of Parquet files that keep receiving new files;
each job keeps its progress in a checkpoint folder and can be stopped and started again.

Exactly-once output: sinks are written from ``foreachBatch`` into one folder per
micro-batch id (``.../batch_id=N``) with overwrite. When a job restarts, Spark replays the
last unfinished micro-batch with the same input, which rewrites that batch's folder
instead of adding a second copy.

Running counts and the lines seen so far are kept in Spark's state store. Tables that are
replaced as a whole (in-degrees, open hours) have one version per micro-batch; a version
counts once its batch is recorded in ``progress``, so readers never see half a table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.operators import scoring
from ridgeline.operators.metric_log import TABLE_SCHEMA, merge_metrics, read_metrics_table
from ridgeline.session import scratch_path
from ridgeline.sources.digits import check_images, compact_pixels, snapshot_arrays
from ridgeline.sources.edges import parse_edge_lines
from ridgeline.sources.readings import parse_readings
from ridgeline.sources.sinks import latest_progress, read_if_exists
from ridgeline.sources.tables import first_line, read_table


@dataclass
class StreamRun:
    """Where a streaming job keeps its state and writes its tables."""

    checkpoint: str
    sink: str
    available_now: bool = True
    max_files_per_trigger: int | None = None

    def source(self, spark: SparkSession, pattern: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(pattern)

    def start(self, writer, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if self.available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent append: the batch's rows replace whatever an earlier attempt wrote."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written under ``path`` (empty if none yet), without the batch id."""
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[f.split()[0] for f in schema.split(",")])


def finish_batch(spark: SparkSession, path: str, batch_id: int, **figures: str | None) -> None:
    """Record in ``<path>/progress`` that the tables of a batch are complete."""
    row = spark.range(1).select(*[F.lit(v).cast("string").alias(k) for k, v in figures.items()], F.lit(True).alias("done"))
    write_batch(row, f"{path}/progress", batch_id)


def read_version(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    """The newest complete version of ``<path>/<table>`` (empty if there is none)."""
    last = latest_progress(spark, f"{path}/progress", "batch_id")
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{table}/batch_id={last}")


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _schema_of(spark: SparkSession, pattern: str):
    return spark.read.parquet(pattern).schema


# --- web-graph edges ------------------------------------------------------------------

EDGE_SCHEMA = "line_id BIGINT, src STRING, dst STRING"
QUARANTINE_SCHEMA = "line_id BIGINT, source_file STRING, line_no INT, line STRING, reason STRING"


def ingest_web_edges(spark: SparkSession, pattern: str, run: StreamRun, on_malformed: str = "drop",
                     wait: bool = True) -> StreamingQuery:
    """Append every edge line of arriving web-graph files to ``<sink>/edges`` exactly once,
    and malformed lines to ``<sink>/quarantine``."""
    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        parsed = parse_edge_lines(df, "web", on_malformed=on_malformed)
        write_batch(parsed.edges, f"{run.sink}/edges", batch_id)
        write_batch(parsed.quarantine, f"{run.sink}/quarantine", batch_id)
        df.unpersist()

    lines = run.source(spark, pattern, _schema_of(spark, pattern))
    q = run.start(lines.writeStream.foreachBatch(batch), "edges")
    if wait:
        _await([q])
    return q


def stream_web_edges_to_table(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Stream the web-graph edge lines into an edge table; returns the table's content."""
    run = run or StreamRun(checkpoint=scratch_path(spark, "stream_web_edges_ckpt"),
                           sink=scratch_path(spark, "stream_web_edges"))
    ingest_web_edges(spark, f"{data_dir.rstrip('/')}/web_edge_lines*.parquet", run)
    return read_batches(spark, f"{run.sink}/edges", EDGE_SCHEMA)


# --- wiki in-degree ---------------------------------------------------------------------

def running_in_degree(spark: SparkSession, pattern: str, run: StreamRun, wait: bool = True) -> list[StreamingQuery]:
    """Keep a running in-degree per lower-cased wiki page in the state store.

    After every micro-batch the counts of all pages are written as a new version of
    ``<sink>/counts``. Malformed lines go to ``<sink>/quarantine`` from a second query on the
    same files.
    """
    schema = _schema_of(spark, pattern)
    lines = run.source(spark, pattern, schema)
    edges = parse_edge_lines(lines, "wiki", on_malformed="drop")
    counts = edges.edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_degree"))

    def replace(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{run.sink}/counts", batch_id)
        finish_batch(df.sparkSession, run.sink, batch_id)

    q1 = run.start(counts.writeStream.outputMode("complete").foreachBatch(replace), "counts")
    bad = parse_edge_lines(run.source(spark, pattern, schema), "wiki", on_malformed="drop").quarantine
    q2 = run.start(bad.writeStream.foreachBatch(
        lambda df, bid: write_batch(df, f"{run.sink}/quarantine", bid)), "quarantine")
    if wait:
        _await([q1, q2])
    return [q1, q2]


def in_degree_table(spark: SparkSession, sink: str) -> DataFrame:
    """The counts after the last complete micro-batch."""
    return read_version(spark, sink, "counts", "node STRING, in_degree BIGINT")


def stream_link_in_degree(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Stream wiki link lines and keep a running in-degree per page; returns the table."""
    run = run or StreamRun(checkpoint=scratch_path(spark, "stream_in_degree_ckpt"),
                           sink=scratch_path(spark, "stream_in_degree"))
    running_in_degree(spark, f"{data_dir.rstrip('/')}/wiki_link_lines*.parquet", run)
    return in_degree_table(spark, run.sink)


# --- reading lines: dedupe and hourly counts -------------------------------------------

def dedupe_lines(spark: SparkSession, pattern: str, header: str, run: StreamRun,
                 wait: bool = True) -> StreamingQuery:
    """Pass on each distinct data line once, with the id of its first copy.

    The state store remembers every line with the times of the first and the last
    micro-batch that held it. Both are equal only in the batch that brings a line for the
    first time, and then the line is written. A batch costs what its own lines cost, however
    many were seen before.
    """
    lines = run.source(spark, pattern, _schema_of(spark, pattern))
    seen = (lines.where((F.col("line") != "") & (F.col("line") != F.lit(header)))
            .withColumn("batch_time", F.current_timestamp())          # one value for a whole micro-batch
            .groupBy("line").agg(F.min("line_id").alias("line_id"), F.min("batch_time").alias("first_seen"),
                                 F.max("batch_time").alias("last_seen")))
    q = run.start(seen.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df.where("first_seen = last_seen").select("line_id", "line"),
                                    f"{run.sink}/lines", bid)), "dedupe")
    if wait:
        _await([q])
    return q


def _reading_header(spark: SparkSession, data_dir: str) -> str:
    return first_line(read_table(spark, data_dir, "reading_lines"))


def stream_reading_dedupe(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Stream reading lines and keep each distinct data line once; returns the output."""
    run = run or StreamRun(checkpoint=scratch_path(spark, "stream_dedupe_ckpt"),
                           sink=scratch_path(spark, "stream_dedupe"))
    dedupe_lines(spark, f"{data_dir.rstrip('/')}/reading_lines*.parquet", _reading_header(spark, data_dir), run)
    return read_batches(spark, f"{run.sink}/lines", "line_id BIGINT, line STRING")


HOURLY_SCHEMA = "country STRING, window_start TIMESTAMP, readings BIGINT"


def hourly_country_counts(spark: SparkSession, pattern: str, header: str, run: StreamRun,
                          lateness: str = "4 days", wait: bool = True) -> StreamingQuery:
    """Hourly counts of valid readings per country that close ``lateness`` after their hour.

    The watermark is the greatest reading time so far minus ``lateness``. Three tables result:
    ``<sink>/closed`` gets each hour once, when the watermark passes its end; ``<sink>/open``
    has the current counts of all other hours, one version per micro-batch; readings that
    arrive for a closed hour are counted in ``<sink>/corrections``. A replayed micro-batch
    starts from the version before it and writes the same rows again.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        session = df.sparkSession
        counts = (parse_readings(df, header).readings
                  .groupBy("country", F.date_trunc("hour", "recorded_at").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("readings"), F.max("recorded_at").alias("latest"))).persist()
        done = read_if_exists(session, f"{run.sink}/progress")
        before = done and done.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
        old = F.lit(before["watermark"] if before else None).cast("timestamp")
        mark = (counts.agg(F.greatest(old, F.max("latest") - F.expr(f"interval {lateness}")).cast("string"))
                .first()[0])
        ended = lambda watermark: F.coalesce(F.col("window_start") + F.expr("interval 1 hour") <= watermark, F.lit(False))
        write_batch(counts.where(ended(old)).drop("latest"), f"{run.sink}/corrections", batch_id)
        current = counts.where(~ended(old)).drop("latest")
        if before:
            current = current.unionByName(session.read.schema(HOURLY_SCHEMA).parquet(
                f"{run.sink}/open/batch_id={before['batch_id']}"))
        current = current.groupBy("country", "window_start").agg(F.sum("readings").alias("readings")).persist()
        new = F.lit(mark).cast("timestamp")
        write_batch(current.where(ended(new)), f"{run.sink}/closed", batch_id)
        write_batch(current.where(~ended(new)), f"{run.sink}/open", batch_id)
        finish_batch(session, run.sink, batch_id, watermark=mark)
        current.unpersist()
        counts.unpersist()

    lines = run.source(spark, pattern, _schema_of(spark, pattern))
    q = run.start(lines.writeStream.foreachBatch(batch), "hourly")
    if wait:
        _await([q])
    return q


def hourly_table(spark: SparkSession, sink: str) -> DataFrame:
    """Closed and open hours together, corrections included."""
    every = (read_batches(spark, f"{sink}/closed", HOURLY_SCHEMA)
             .unionByName(read_batches(spark, f"{sink}/corrections", HOURLY_SCHEMA))
             .unionByName(read_version(spark, sink, "open", HOURLY_SCHEMA)))
    return every.groupBy("country", "window_start").agg(F.sum("readings").alias("readings"))


def stream_readings_country_hourly(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Stream reading lines into hourly counts per country; returns the counts."""
    run = run or StreamRun(checkpoint=scratch_path(spark, "stream_hourly_ckpt"),
                           sink=scratch_path(spark, "stream_hourly"))
    hourly_country_counts(spark, f"{data_dir.rstrip('/')}/reading_lines*.parquet",
                          _reading_header(spark, data_dir), run)
    return hourly_table(spark, run.sink)


# --- training metrics -----------------------------------------------------------------

def ingest_metrics(spark: SparkSession, pattern: str, run: StreamRun, wait: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the metrics table at ``<sink>/metrics``.

    Merging keeps the winning row per point and gives the same table for every split into
    batches, so late rows are admitted and a replayed batch changes nothing.
    """
    raw = run.source(spark, pattern, _schema_of(spark, pattern))
    q = run.start(raw.writeStream.foreachBatch(
        lambda df, bid: merge_metrics(df.sparkSession, df, f"{run.sink}/metrics")), "metrics")
    if wait:
        _await([q])
    return q


def metrics_table(spark: SparkSession, sink: str) -> DataFrame:
    table = read_metrics_table(spark, f"{sink}/metrics")
    return spark.createDataFrame([], TABLE_SCHEMA) if table is None else table


def stream_training_metrics(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Stream the metric log into the clean metrics table; returns the table."""
    run = run or StreamRun(checkpoint=scratch_path(spark, "stream_metrics_ckpt"),
                           sink=scratch_path(spark, "stream_metrics"))
    ingest_metrics(spark, f"{data_dir.rstrip('/')}/training_metrics*.parquet", run)
    return metrics_table(spark, run.sink)


# --- digit scoring ----------------------------------------------------------------------

PREDICTION_SCHEMA = "image_id BIGINT, split STRING, prediction INT, loss DOUBLE"


def score_digits(spark: SparkSession, pattern: str, theta: np.ndarray, run: StreamRun,
                 wait: bool = True) -> StreamingQuery:
    """Score arriving images with one softmax model; predictions and quarantined rows are
    appended per micro-batch, exactly once."""
    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        checked = check_images(df)
        scored = scoring.score(compact_pixels(checked.valid), theta)
        write_batch(scored.select("image_id", "split", "prediction", "loss"), f"{run.sink}/predictions", batch_id)
        write_batch(checked.quarantine, f"{run.sink}/quarantine", batch_id)
        df.unpersist()

    images = run.source(spark, pattern, _schema_of(spark, pattern))
    q = run.start(images.writeStream.foreachBatch(batch), "scoring")
    if wait:
        _await([q])
    return q


def stream_digit_scoring(spark: SparkSession, data_dir: str, snapshot_id: int = 22,
                         run: StreamRun | None = None) -> DataFrame:
    """Stream digit images and score them with one saved snapshot; returns predictions."""
    run = run or StreamRun(checkpoint=scratch_path(spark, "stream_scoring_ckpt"),
                           sink=scratch_path(spark, "stream_scoring"))
    snaps = read_table(spark, data_dir, "model_snapshots").where(F.col("snapshot_id") == snapshot_id)
    theta = snapshot_arrays(snaps)[snapshot_id]
    score_digits(spark, f"{data_dir.rstrip('/')}/digit_images*.parquet", theta, run)
    return read_batches(spark, f"{run.sink}/predictions", PREDICTION_SCHEMA)
