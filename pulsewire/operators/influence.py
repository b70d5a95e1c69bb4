"""Influence in a network: who is pointed to by whom counts, and so does how much each of them is pointed to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.session import run_folder

#: Share of its influence that an account passes on.
DAMPING = 0.85
#: Largest relative change in a round at which the numbers are done: they are then within six times as much of their limit.
PRECISION = 1e-5


def influence(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, influence``: the stationary influences over distinct links ``source, target`` between ``nodes`` (``node``).

    Each node passes its influence on in equal shares along its links, or to all nodes if it has none.
    The influences add up to 1.

    What all nodes get alike, from the start and from nodes without links, only scales the
    result. So each round adds 1 to what comes along links, and the numbers are scaled to add up to 1 at the end:
    a network without cycles is done after as many rounds as its longest chain.
    """
    spark = nodes.sparkSession
    folder = run_folder(spark, "influence")
    shares = links.groupBy("source").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    links.join(shares, "source").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    nodes.select("node", F.lit(1.0).alias("weight")).write.parquet(f"{folder}/round-0")
    done, change = 0, 1.0
    while change > PRECISION:
        current = spark.read.parquet(f"{folder}/round-{done}")
        passed = links.join(current, F.col("source") == F.col("node")).groupBy("target").agg(F.sum(F.col("weight") * F.col("share")).alias("received"))
        following = current.join(passed, F.col("node") == F.col("target"), "left").select(
            "node", (1 + F.coalesce("received", F.lit(0.0))).alias("weight"), F.col("weight").alias("before"))
        done += 1
        following.select("node", "weight", (F.abs(F.col("weight") - F.col("before")) / F.col("weight")).alias("change")).write.parquet(f"{folder}/round-{done}")
        change = spark.read.parquet(f"{folder}/round-{done}").agg(F.max("change")).first()[0] or 0.0
    final = spark.read.parquet(f"{folder}/round-{done}")
    total = final.agg(F.sum("weight")).first()[0] or 1.0
    return final.select("node", (F.col("weight") / total).alias("influence"))
