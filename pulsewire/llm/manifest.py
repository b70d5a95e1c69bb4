"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves of one tree per group; the groups' roots are the leaves of a
top tree. Every level is a table of nodes. A node finds the others of its run
by computing their places and joining the table with itself, and the first node
of each run emits the parent. A row's proof is what its ancestors' runs hold
beside them, so any single row can be checked against the root without the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.llm.components import stored
from pulsewire.session import run_folder

#: The place of a row within its task, in the lower bits of Spark's increasing ids.
ROW_BITS = (1 << 33) - 1


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its byte count, a colon and its text, or ``-`` if null, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in the order of ``order`` within each ``tree``, and ``size``, the rows of the tree.

    Rows are sorted in ranges, so that a tree with most of the rows is spread over many tasks.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["tree", *order]
    ranges = stored(
        rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        .withColumn("range", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id().bitwiseAND(ROW_BITS)),
        "manifest-leaves",
    )
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranges.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        "tree", "range", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    return ranges.join(runs, ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``left`` and ``right``: the digests before and after each node in its run, run together."""
    slot = F.col("place") % fanout
    shifted = []
    for shift in range(1, fanout):
        # The node at `place` is what the node `shift` slots further on, round its run, looks for.
        seeker = F.col("place").bitwiseXOR(F.lit(1)) if fanout == 2 else F.col("place") - slot + (slot + shift) % fanout
        shifted.append(nodes.select("tree", seeker.alias("place"), F.struct(slot.alias("slot"), "digest").alias(f"sibling_{shift}")))
    found = nodes
    for siblings in shifted:
        found = found.join(siblings, ["tree", "place"], "left")
    run = F.array_sort(F.array_compact(F.array(*[f"sibling_{shift}" for shift in range(1, fanout)])))

    def side(keep) -> Column:
        return F.array_join(F.transform(F.filter(run, keep), lambda s: s["digest"]), "")

    return found.select(*nodes.columns, side(lambda s: s["slot"] < slot).alias("left"), side(lambda s: s["slot"] > slot).alias("right"))


def climb(leaves: DataFrame, fanout: int) -> tuple[DataFrame, int]:
    """All nodes of all trees (``level, tree, place, size, digest, left, right``), and the number of levels.

    ``size`` counts the nodes of the tree on that level; the root is the one whose size is 1.
    """
    spark = leaves.sparkSession
    folder = f"{run_folder(spark, 'manifest')}/nodes"
    nodes, level = leaves.select("tree", "place", "size", "digest"), 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        path = f"{folder}/level={level}"
        with_siblings(nodes, fanout).write.parquet(path)
        level += 1
        if largest <= 1:
            return spark.read.parquet(folder), level
        first = spark.read.parquet(path).where((F.col("size") > 1) & (F.col("place") % fanout == 0))
        nodes = first.select(
            "tree", F.expr(f"place div {fanout}").alias("place"), F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"),
            digest(F.concat("digest", "right")).alias("digest"),
        )
        largest = -(-largest // fanout)


def with_path(leaves: DataFrame, nodes: DataFrame, levels: int, fanout: int) -> DataFrame:
    """Add ``path``: for each leaf, ``left`` and ``right`` of its ancestors from itself up to below the root."""
    for level in range(levels - 1):
        step = nodes.where((F.col("level") == level) & (F.col("size") > 1)).select(
            "tree", F.col("place").alias("ancestor"), F.struct("left", "right").alias(f"step_{level}"))
        leaves = leaves.withColumn("ancestor", F.expr(f"place div {fanout ** level}")).join(step, ["tree", "ancestor"], "left").drop("ancestor")
    steps = [f"step_{level}" for level in range(levels - 1)]
    path = F.array_compact(F.array(*steps)) if steps else F.array().cast("array<struct<left:string,right:string>>")
    return leaves.withColumn("path", path).drop(*steps)


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str, fanout: int = 2) -> DataFrame:
    """The Merkle tree over ``rows``: ``row`` (a struct of all columns given), ``subroot``, ``root`` and ``path``.

    ``leaf`` names the column with each row's digest. Leaves of a ``group`` stand
    in ascending ``order``; every ``fanout`` consecutive nodes become their digest,
    the last run also with fewer, until one is left, the subroot. Subroots in
    ascending order of their group, the null group first, become ``root`` likewise.
    Rows equal in ``order`` stand in the order of their digests (nulls first);
    repeated rows are leaves of their own, and as their digests are equal, either may stand first.
    No rows give no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # keeps the order, and joins nulls
    leaves = in_order(
        rows.select(named.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row")),
        ["key", "digest"],
    )
    nodes, levels = climb(leaves, fanout)
    subroots = nodes.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    tops, top_levels = climb(top_leaves := in_order(subroots, ["key"]), fanout)
    top = tops.where("size = 1").first()
    trees = with_path(top_leaves, tops, top_levels, fanout).select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("top_path"))
    return with_path(leaves, nodes, levels, fanout).join(trees, "tree").select(
        "row", "subroot", F.lit(top.digest if top else None).cast("string").alias("root"), F.concat("path", "top_path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(path: Column) -> Column:
    """One digest of everything on a path, in order."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))
