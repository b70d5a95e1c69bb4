"""Bounded-memory sketches: heavy hitters over a column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slots that merge the per-task sketches before the one final merge, so the
# final task combines at most this many sketches however many tasks there are.
MERGE_SLOTS = 256


def heavy_hitters(df: DataFrame, col: str, support: float, error: float) -> DataFrame:
    """Values of ``col`` holding at least ``support`` of all rows, with estimated counts.

    Uses Spark's mergeable frequent-items sketch: every task builds one sketch
    of its rows (``approx_top_k_accumulate``), sketches are merged first within
    ``MERGE_SLOTS`` groups of tasks and then once more
    (``approx_top_k_combine``), and the heavy values are read from the merged
    sketch (``approx_top_k_estimate``). Memory per task is the sketch size, not
    the number of distinct values. The sketch tracks ``m`` values with ``m`` a
    power of two at least ``16 / error``, which keeps the count error far below
    ``error`` times the total; values are kept when their estimate reaches the
    midpoint between ``support`` and ``support - error``.
    """
    m = 1 << max(10, math.ceil(math.log2(16.0 / error)))
    k = min(m, math.ceil(2.0 / support) + 1)
    keep = support - error / 2.0
    slot = F.pmod(F.spark_partition_id(), F.lit(MERGE_SLOTS)).alias("_slot")
    per_slot = df.groupBy(slot).agg(
        F.count(col).alias("n"),
        F.expr(f"approx_top_k_accumulate({col}, {m})").alias("sketch"),
    )
    merged = per_slot.agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_combine(sketch, {m})").alias("sketch"),
    )
    return (
        merged.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("t"))
        .select(F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias("count"), "n")
        .where(F.col("count") >= F.lit(keep) * F.col("n"))
        .select(col, "count")
    )
