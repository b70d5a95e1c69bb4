"""Top-k and keep-latest operators.

All three avoid gathering a group in one place: a global top-k plans as
``TakeOrderedAndProject`` (each task keeps its own k best, one task merges k
rows per task), a per-group top-k keeps at most k rows per group in every task
before the shuffle (Spark's window group limit), and keep-latest is a
``max_by`` aggregate with map-side partial aggregation, so a hot key is reduced
in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``, sorted."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def keep_latest(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per key: a row whose ``order`` value is greatest (ties: any one)."""
    cols = [c for c in df.columns]
    rest = [c for c in cols if c not in keys]
    picked = F.max_by(F.struct(*rest), order).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*").select(*cols)
