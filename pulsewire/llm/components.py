"""Connected components of a graph that is a DataFrame of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.session import checkpoint_root, run_folder

#: Rows of two or three numbers up to which every executor gets a copy: at most about 50 MB.
SHIPPED_KEYS = 1_000_000
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query run within as soon as its result is written.

    Otherwise they stay until the driver collects garbage, so those of all steps of a job add up on disk.
    """
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that a lost executor costs no earlier step."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    with shuffles_freed(df.sparkSession):
        return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared run folder and read it back: compressed, and later reads are pruned."""
    path = f"{run_folder(df.sparkSession, name)}/table"
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def ship_if_small(keys: DataFrame, rows: int = SHIPPED_KEYS) -> DataFrame:
    """Mark ``keys`` for a broadcast if it has at most ``rows`` rows; otherwise Spark chooses the join."""
    keys = cut_lineage(keys)
    return F.broadcast(keys) if keys.count() <= rows else keys


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that each id in ``links`` (``a, b``) reaches.

    Each round joins every node to its neighbour of lowest rank, a hash of the
    id, and goes on with the links between the merged nodes. Ranks are random,
    so each round merges a constant share of the nodes even of a long chain.
    Rounds pass tables on: a checkpoint would hand the optimiser all that it knows
    about the columns, which grows from round to round until the driver is full.
    """

    def rank(name: str):
        return F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("node"))

    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    nodes = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parent = stored(
            both.groupBy(F.col("a").alias("id"))
            .agg(F.min(rank("b")).alias("near"))
            .select("id", F.least(F.struct(F.xxhash64("id").alias("rank"), F.col("id").alias("node")), "near")["node"].alias("to")),
            "parents",
        )
        a = parent.select(F.col("id").alias("a"), F.col("to").alias("to_a"))
        b = parent.select(F.col("id").alias("b"), F.col("to").alias("to_b"))
        links = stored(
            links.join(a, "a").join(b, "b").where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
            "links",
        )
        if nodes is None:
            nodes = parent
        else:
            moved = parent.select(F.col("id").alias("to"), F.col("to").alias("next"))
            nodes = stored(nodes.join(moved, "to", "left").select("id", F.coalesce("next", "to").alias("to")), "nodes")
    if nodes is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = nodes.groupBy("to").agg(F.min("id").alias("component"))
    return nodes.join(smallest, "to").select("id", F.least("id", "component").alias("component"))
