"""Writers for job outputs and saved state.

Every writer here goes through Spark's file committers, so a failed job leaves no partial
output visible, and all paths are supplied by the caller (normally a folder on the shared
storage returned by :func:`ridgeline.session.scratch_path`).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_part_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write ``df`` as unordered part files, one per partition, in parquet or TSV."""
    if fmt == "parquet":
        df.write.mode(mode).parquet(path)
    elif fmt == "tsv":
        df.write.mode(mode).option("sep", "\t").option("quote", "\u0000").csv(path)
    else:
        raise ValueError(f"unknown output format {fmt!r}")


def _pack(order_col: str, columns: list[str]) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        rows = rows.sort_by(order_col).select(columns)
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=15))) as stream:
            stream.write_table(rows.combine_chunks())
        return pa.table({"run": [key[0].as_py()], "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return pack


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch.column("rows"):
            yield from pa.ipc.open_stream(rows.as_buffer())


def packed_runs(df: DataFrame, order_col: str = "pos", run_rows: int = 10_000, columns: list[str] | None = None) -> DataFrame:
    """``run, rows``: runs of ``run_rows`` consecutive rows by their numbers ``order_col``, each
    sorted and compressed by a task of its own. ``columns`` are those to keep, all by default."""
    return (df.withColumn("_run", F.floor(F.col(order_col) / run_rows)).groupBy("_run")
            .applyInArrow(_pack(order_col, columns or df.columns), "run BIGINT, rows BINARY"))


def in_one_partition(df: DataFrame, order_col: str = "pos", run_rows: int = 10_000, columns: list[str] | None = None) -> DataFrame:
    """All rows in one partition, in order of their numbers ``order_col`` (unique, from 0 or 1),
    with all columns or only ``columns``.

    Many tasks sort and compress the rows in runs. The one task behind them reads and orders the
    compressed runs, and opens one after the other.
    """
    runs = packed_runs(df, order_col, run_rows, columns).repartition(1).sortWithinPartitions("run")
    return runs.select("rows").mapInArrow(_unpack, df.select(columns or df.columns).schema)


def write_ordered_text(df: DataFrame, path: str, order_col: str = "pos", text_col: str = "line") -> None:
    """Write the text column in ``order_col`` order as one file, which one task writes."""
    in_one_partition(df.select(order_col, text_col), order_col, columns=[text_col]).write.mode("overwrite").text(path)


def write_ordered_parts(df: DataFrame, path: str, part_col: str = "part", order_col: str = "pos",
                        text_col: str = "line") -> None:
    """Write the text column as one file per part, in order, under folders ``file=000000`` and
    up, so the files read in name order give the whole text. Each task writes whole parts."""
    (df.withColumn("file", F.format_string("%09d", F.col(part_col)))
     .repartitionByRange("file").sortWithinPartitions("file", order_col)
     .select("file", text_col).write.mode("overwrite").partitionBy("file").text(path))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    Used for idempotent appends: re-running a step rewrites its own partition instead of
    adding a second copy.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a parquet folder, or return None when nothing has been written there yet."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.limit(0).collect()
        return df
    except Exception as exc:  # a missing folder surfaces as an analysis error
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def latest_progress(spark: SparkSession, path: str, column: str) -> int | None:
    """Greatest value of ``column`` in a progress table, or None if none was saved."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    row = df.agg(F.max(column)).first()
    return None if row is None or row[0] is None else int(row[0])


def first_saved(spark: SparkSession, path: str, value: str) -> str:
    """The text saved at ``path`` by the first call; that call saves its ``value``."""
    saved = read_if_exists(spark, path, "value STRING")
    row = None if saved is None else saved.first()
    if row is None:
        spark.createDataFrame([(value,)], "value STRING").coalesce(1).write.mode("overwrite").parquet(path)
        return value
    return row["value"]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
