"""Periods in which a source of timed rows sent nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.session import checkpoint


def silent_periods(rows: DataFrame, source: str, at: str, longest_gap_seconds: int) -> DataFrame:
    """``source, silent_from, silent_until, hours`` for each time of more than
    ``longest_gap_seconds`` between successive rows of a source.

    A source whose last row lies that far behind the newest row of all is silent still: its
    ``silent_until`` is null, and its hours count up to that newest row. Rows without a time are
    ignored. Order and repeats do not matter.

    Time is cut into slots as long as the gap. No gap fits inside a slot, so the first and last
    row of each slot are enough. They are found before the shuffle, and a source that sends a
    third of all rows costs no more than its number of slots.
    """
    gap = longest_gap_seconds * 1_000_000
    time = F.unix_micros(at)
    slots = checkpoint(rows.where(F.col(at).isNotNull()).groupBy(source, (time - F.pmod(time, F.lit(gap))).alias("_slot"))
                       .agg(F.min(at).alias("_first"), F.max(at).alias("silent_from")), "time_slots")
    newest = slots.agg(F.max(F.unix_micros("silent_from"))).first()[0]
    following = F.lead("_first").over(Window.partitionBy(source).orderBy("_slot"))
    length = F.coalesce(F.unix_micros("silent_until"), F.lit(newest).cast("bigint")) - F.unix_micros("silent_from")
    return (slots.withColumn("silent_until", following).where(length > gap)
            .select(source, "silent_from", "silent_until", (length / F.lit(3.6e9)).alias("hours")))
