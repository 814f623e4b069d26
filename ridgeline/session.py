"""Session helpers: building a session for command-line runs and locating shared storage.

Library functions never create a session themselves; they take one (or a DataFrame) from
the caller. The helpers here are for entry points and for jobs that must write state,
such as iteration checkpoints, resumable training saves and streaming sinks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "ridgeline",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution stays on so Spark can coalesce small shuffles and split skewed
    join partitions at run time. Timestamps are handled in UTC throughout.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Reads the context's checkpoint directory, which Spark fills from
    ``spark.checkpoint.dir``. Jobs that cut lineage or save state write below it, so the
    data survives the loss of any executor. There is deliberately no fallback to a
    machine-local folder: on a cluster that would silently break recovery.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            sc.setCheckpointDir(directory)
            directory = sc.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
            "(or call SparkContext.setCheckpointDir) before running this job")
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's outputs or state."""
    return f"{checkpoint_root(spark)}/ridgeline/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it
    back, cutting its lineage.

    The table lives on shared storage, so it survives the loss of the executors that
    computed it (unlike a local checkpoint). Writing a table computes ``df`` once, where
    ``Dataset.checkpoint`` would compute it a second time to save it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)       # a known schema saves reading the files for it


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Run a block under other session settings and restore the former ones after it.

    Only queries that run inside the block are affected, so results must be written or
    cached before it ends.
    """
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value).lower() if isinstance(value, bool) else str(value))
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
