"""Global numbering and per-group running maxima without single-task windows.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task, and a
window partitioned by a key that holds a large share of the rows does the same for that
key. The operators here get the same answers with work spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import checkpoint


def number_rows(df: DataFrame, order: list[Column | str], pos_col: str = "pos", start: int = 1) -> DataFrame:
    """Add ``pos_col`` numbering the rows ``start, start+1, ...`` in ``order``.

    The rows are range-partitioned and sorted (Spark samples the keys to balance the
    ranges), tagged with their partition and position, and written to the checkpoint
    folder so the tags are stable. A table with one row per partition then gives each partition's offset; it is
    as small as the partition count and is broadcast. Give ``order`` a unique last key so
    that equal keys cannot pile up in one range.
    """
    tagged = checkpoint(df.orderBy(*order)
                        .select("*", F.spark_partition_id().alias("_part"),
                                F.monotonically_increasing_id().alias("_mid")), "numbered")
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    cols = [c for c in df.columns]
    return (tagged.join(F.broadcast(offsets), "_part")
            .select((F.lit(start) + F.col("_offset") + F.col("_mid") - F.col("_first")).alias(pos_col), *cols))


def running_max_before(df: DataFrame, group: str, order: str, value: str, out: str,
                       chunk_rows: int = 1 << 16) -> DataFrame:
    """Greatest ``value`` among earlier rows (smaller ``order``) of the same ``group``.

    Rows are cut into chunks of ``chunk_rows`` consecutive ``order`` values. Inside a
    chunk a window does the running maximum, so no task holds more than one chunk of a
    group, however large the group. A chunk-level table (one row per chunk) carries the
    maximum of all earlier chunks. ``order`` must be a non-negative integer column that is
    unique within the group.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_rows)).alias("_chunk")
    with_chunk = checkpoint(df.select("*", chunk), "chunked")      # used twice below, computed once
    w_in = (Window.partitionBy(group, "_chunk").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))
    local = with_chunk.select("*", F.max(value).over(w_in).alias("_local"))
    per_chunk = with_chunk.groupBy(group, "_chunk").agg(F.max(value).alias("_cmax"))
    w_chunks = (Window.partitionBy(group).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_chunk.select(group, "_chunk", F.max("_cmax").over(w_chunks).alias("_prior"))
    return (local.join(prior, [group, "_chunk"], "left")
            .select(*df.columns, F.greatest("_local", "_prior").alias(out)))


def group_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, median``: the exact median of ``value`` (a number, never null) in each group, the
    mean of the middle two for an even count.

    All rows are numbered in order of group and value, and the middle ones are looked up by
    number, so a group of any size stays spread over tasks.
    """
    rows = checkpoint(df.select(F.col(group), F.col(value), F.monotonically_increasing_id().alias("_tie")), "median_rows")
    numbered = number_rows(rows, [group, value, "_tie"], "_pos", start=0)
    middle = (numbered.groupBy(group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select(group, F.explode(F.array(F.col("_first") + F.expr("(_n - 1) div 2"), F.col("_first") + F.expr("_n div 2"))).alias("_pos")))
    return numbered.select("_pos", value).join(middle, "_pos").groupBy(group).agg(F.avg(value).alias("median"))
