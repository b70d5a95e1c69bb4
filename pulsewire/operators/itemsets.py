"""Market-basket operators: top co-occurring item pairs and closed frequent item sets.

Baskets are given as distinct ``(basket, item)`` rows.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.session import run_folder

# Items whose presence in a basket one long holds.
BITS = 63

# Largest candidate set joined to the baskets by broadcast; beyond it a shuffle join is used.
MAX_BROADCAST_CANDIDATES = 200_000


def _pairs_of(items: str) -> F.Column:
    # All (a, b) with a < b from a sorted, distinct item array.
    return F.expr(
        f"flatten(transform({items}, (x, i) -> "
        f"transform(slice({items}, i + 2, greatest(size({items}), 1)), y -> named_struct('a', x, 'b', y))))"
    )


def top_pairs(baskets: DataFrame, basket: str, item: str, k: int, start_candidates: int = 128) -> DataFrame:
    """The ``k`` item pairs found together in the most baskets, exactly.

    A pair can only reach count ``T`` if both of its items are in at least ``T``
    baskets. So take ``T`` as the basket count of the ``r``-th most frequent
    item, count pairs among items with count >= ``T`` only, and stop when at
    least ``k`` of those pairs reach ``T``: then no other pair can enter the top
    ``k``. Otherwise ``r`` grows fourfold and the round repeats; once every item
    is a candidate the result is exact by construction. Each basket only
    produces pairs of candidate items, so its work is bounded by the candidate
    count, whatever the basket's size; pair counts are partially aggregated in
    every task before the shuffle.

    Returns ``rank`` (1..k), ``item_a`` < ``item_b`` (binary order), ``invoices``.
    """
    counts = baskets.groupBy(item).agg(F.count("*").alias("n")).persist()
    try:
        n_items = counts.count()
        r = start_candidates
        while True:
            if r >= n_items:
                threshold = 0
            else:
                row = counts.orderBy(F.desc("n"), F.asc(item)).limit(r).agg(F.min("n")).first()
                threshold = int(row[0])
            cand = counts.where(F.col("n") >= threshold).select(item)
            n_cand = cand.count() if threshold > 0 else n_items
            if n_cand <= MAX_BROADCAST_CANDIDATES:
                cand = F.broadcast(cand)
            kept = baskets.join(cand, item, "left_semi") if threshold > 0 else baskets
            sets = kept.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items"))
            pairs = (
                sets.select(F.explode(_pairs_of("items")).alias("p"))
                .groupBy(F.col("p.a").alias("item_a"), F.col("p.b").alias("item_b"))
                .agg(F.count("*").alias("invoices"))
                .where(F.col("invoices") >= max(threshold, 1))
            )
            order = [F.desc("invoices"), F.asc("item_a"), F.asc("item_b")]
            top = pairs.orderBy(*order).limit(k).persist()
            if threshold == 0 or top.count() >= k:
                return top.select(
                    F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "item_a", "item_b", "invoices")
            top.unpersist()
            r *= 4
    finally:
        counts.unpersist()


def closed_frequent_sets(baskets: DataFrame, basket: str, item: str, min_support: float) -> DataFrame:
    """Every closed item set contained in at least ``min_support`` of the baskets.

    A set is closed if any further item lowers the number of baskets that hold
    it, so the result tells the count of every frequent set without listing the
    subsets that add nothing; a single large basket is one set, not 2^size.

    Sets grow level by level. Adding item ``j`` to a set gives a candidate, and
    the items common to all its baskets, a bitwise AND of their bit sets, are its
    closure. The closure is kept only if it has no new item before ``j``; so each
    closed set is reached exactly once and none has to be looked up. Each level
    is one aggregation, partly done before the shuffle. Only frequent items get a
    bit: at most the mean basket size divided by ``min_support``, at any input size.

    Returns ``items`` (ascending binary order), ``freq`` and ``support``. Sets
    exactly at the threshold are kept. NULL items and baskets must be left out before.
    """
    spark = baskets.sparkSession
    folder = run_folder(spark, "item-sets")
    n = baskets.select(basket).distinct().count()
    min_count = max(1, math.ceil(Fraction(str(min_support)) * n))
    common = baskets.groupBy(item).agg(F.count("*").alias("n")).where(F.col("n") >= min_count).collect()
    common.sort(key=lambda row: row[0])
    if not common:
        return spark.createDataFrame([], "items array<string>, freq bigint, support double")
    names = [row[0] for row in common]
    words = [f"bits_{w}" for w in range(len(names) // BITS + 1)]

    numbered = baskets.join(F.broadcast(spark.createDataFrame(list(enumerate(names)), f"number int, `{item}` string")), item)
    bit = F.expr(f"shiftleft(1L, number % {BITS})")
    packed = numbered.groupBy(basket).agg(
        F.sort_array(F.collect_list("number")).alias("numbers"),
        *[F.sum(F.when(F.floor(F.col("number") / BITS) == w, bit).otherwise(0)).alias(name) for w, name in enumerate(words)])
    everywhere = [i for i, row in enumerate(common) if row[1] == n]
    rows = (
        packed.groupBy("numbers", *words).agg(F.count("*").alias("rows"))
        .withColumn("found", F.lit(everywhere).cast("array<int>")).withColumn("last", F.lit(-1))
    )

    def before(numbers: str) -> F.Column:
        return F.size(F.filter(numbers, lambda x: x < F.col("next")))

    is_common = F.expr(f"filter(sequence(0, {len(names) - 1}), x -> getbit(array({', '.join(words)})[x div {BITS}], x % {BITS}) = 1)")
    levels, level = [], 0
    while True:
        rows.write.parquet(f"{folder}/rows-{level}")
        rows = spark.read.parquet(f"{folder}/rows-{level}")
        grown = rows.withColumn("next", F.explode(F.filter("numbers", lambda x: (x > F.col("last")) & ~F.array_contains("found", x))))
        sets = (
            grown.groupBy("found", "next").agg(F.sum("rows").alias("freq"), *[F.bit_and(name).alias(name) for name in words])
            .where(F.col("freq") >= min_count).withColumn("closure", is_common)
            .where(before("closure") == before("found")).select("found", "next", "closure", "freq")
        )
        sets.write.parquet(f"{folder}/sets-{level}")
        sets = spark.read.parquet(f"{folder}/sets-{level}")
        if sets.isEmpty():
            break
        levels.append(sets.select("closure", "freq"))
        rows = grown.join(sets.drop("freq"), ["found", "next"]).select(
            "numbers", *words, "rows", F.col("closure").alias("found"), F.col("next").alias("last"))
        level += 1
    if everywhere:
        levels.append(spark.createDataFrame([(everywhere, n)], "closure array<int>, freq bigint"))
    found = reduce(DataFrame.union, levels)
    return found.select(
        F.transform("closure", lambda x: F.lit(names)[x]).alias("items"), F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(n)).alias("support"))
