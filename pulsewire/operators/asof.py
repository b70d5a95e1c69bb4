"""As-of join: for each row, the latest row of another table that is not after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(asks: DataFrame, facts: DataFrame, keys: list[str], time: str, rank: str, hours: int = 24) -> DataFrame:
    """``asks`` with ``fact``: the row of ``facts`` (a struct) with equal keys and the latest ``time`` not after its own.

    Both tables have the ``keys`` (never NULL) and a ``time``; of facts at the same time the one
    with the greatest ``rank`` wins. Without an earlier fact, ``fact`` is NULL.

    Rows are never paired. Each key's time is cut into blocks of ``hours``. Within a
    block, one pass in order of time carries the last fact along; for what
    comes before, each block only passes on its latest fact. So a key with
    very many rows is spread over as many tasks as it has blocks.
    """
    block = F.floor(F.unix_seconds(time) / (hours * 3600)).alias("block_")
    order = F.struct(F.col(time).alias("time_"), F.col(rank).alias("rank_"))
    known = facts.select(*keys, F.col(time).alias("time_"), block, F.struct(order.alias("order_"), F.struct(*facts.columns).alias("row_")).alias("fact_"))
    asked = asks.select(*keys, F.col(time).alias("time_"), block, F.struct(*asks.columns).alias("ask_"))

    together = known.unionByName(asked, allowMissingColumns=True)
    in_order = Window.partitionBy(*keys, "block_").orderBy("time_", F.col("ask_").isNotNull(), "fact_.order_.rank_")
    so_far = F.last("fact_", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = together.withColumn("fact_", so_far).where(F.col("ask_").isNotNull())

    latest = known.groupBy(*keys, "block_").agg(F.max_by("fact_", "fact_.order_").alias("latest_"))
    blocks = latest.unionByName(asked.select(*keys, "block_").distinct(), allowMissingColumns=True) \
        .groupBy(*keys, "block_").agg(F.first("latest_", ignorenulls=True).alias("latest_"))
    earlier = Window.partitionBy(*keys).orderBy("block_").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = blocks.select(*keys, "block_", F.last("latest_", ignorenulls=True).over(earlier).alias("earlier_"))
    return answered.join(passed_on.where(F.col("earlier_").isNotNull()), [*keys, "block_"], "left").select(
        "ask_.*", F.coalesce("fact_", "earlier_")["row_"].alias("fact"))
