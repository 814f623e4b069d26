"""Table and text-file scans.

All jobs work on a *lines table*: one row per text line with ``line_id`` (unique),
``source_file``, ``line_no`` (1-based within the file) and ``line`` (the text without its
line break). Data already stored that way is read with :func:`read_table`; raw text files
are turned into the same shape by :func:`read_text_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.session import checkpoint

LINE_COLUMNS = ["line_id", "source_file", "line_no", "line"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every text file matching ``pattern`` (a path, folder or glob) as a lines table.

    ``line_no`` is exact even when a large file is split across many tasks: each split's
    rows are numbered locally, and a small table of per-split counts (one row per split,
    so bounded by the task count) supplies each split's offset within its file.
    ``line_id`` is unique but not contiguous.
    """
    raw = (spark.read.text(pattern)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("source_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("line_id")))
    raw = checkpoint(raw, "text_lines")
    per_block = (raw.groupBy("source_file", "_block")
                 .agg(F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first_id")))
    offsets = per_block.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(
            Window.partitionBy("source_file").orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (raw.join(F.broadcast(offsets.select("source_file", "_block", "_offset", "_first_id")),
                     ["source_file", "_block"])
            .select("line_id", "source_file",
                    (F.col("_offset") + F.col("line_id") - F.col("_first_id") + 1)
                    .cast("int").alias("line_no"),
                    "line"))


def first_line(lines: DataFrame) -> str | None:
    """Text of the line with the smallest ``(source_file, line_no)``: the header.

    The first pass reads only the ``source_file`` column; the second reads the rows of
    that one file, through a filter that Parquet scans push down to skip other files'
    row groups. Only the one line reaches the driver.
    """
    first_file = lines.agg(F.min("source_file")).first()[0]
    if first_file is None:
        return None
    row = (lines.where(F.col("source_file") == F.lit(first_file))
           .agg(F.min_by("line", "line_no").alias("h")).first())
    return None if row is None else row["h"]
