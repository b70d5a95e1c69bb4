"""Sessionization: split each key's events where the idle gap exceeds a bound.

Sorting every event of a key in one window partition would put a key that
holds a large share of the events in one task. Instead events are bucketed by
time into buckets as wide as the gap. Within a bucket all events are less than
a gap apart, so a session can only start at a bucket's earliest event, and it
does exactly when the previous non-empty bucket of the key ended more than a
gap earlier. The ordered pass per key runs over bucket summaries (one row per
key and bucket, bounded by the key's time span, not its event count), which
then add up to sessions, as every bucket lies in one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.functions.numbers import floor_div


def sessionize(events: DataFrame, key: str, time_col: str, gap_seconds: int,
               sums: dict[str, str] | None = None) -> DataFrame:
    """One row per session of ``key``: ``session_start``, ``session_end``, ``invoices`` and sums.

    A new session starts when the time since the key's previous event is more
    than ``gap_seconds``; a gap of exactly ``gap_seconds`` stays in the session.
    ``sums`` maps decimal columns to output names; they are summed exactly and
    returned as doubles. Events with a NULL time are ignored.
    """
    sums = sums or {}
    gap = F.lit(gap_seconds * 1_000_000).cast("bigint")
    e = (events.where(F.col(time_col).isNotNull())
         .withColumn("_us", F.unix_micros(time_col))
         .withColumn("_b", floor_div(F.col("_us"), gap)))
    buckets = e.groupBy(key, "_b").agg(
        F.min("_us").alias("_lo"), F.max("_us").alias("_hi"),
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.count("*").alias("_events"),
        *[F.sum(c).alias(f"_sum_{name}") for c, name in sums.items()],
    )
    w = Window.partitionBy(key).orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    starts_here = prev_hi.isNull() | (F.col("_lo") - prev_hi > gap)
    start = F.last(F.when(starts_here, F.col("_lo")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        buckets.withColumn("_start", start)
        .groupBy(key, "_start")
        .agg(
            F.min("_first").alias("session_start"),
            F.max("_last").alias("session_end"),
            F.sum("_events").alias("invoices"),
            *[F.sum(f"_sum_{name}").cast("double").alias(name) for name in sums.values()],
        )
        .drop("_start")
    )
