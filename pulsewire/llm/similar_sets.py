"""Links between similar sets that share buckets.

Members of a bucket are compared with a few centres at a time. Whatever links
is one component from then on, and used centres leave their bucket. This goes on
until no bucket holds two members that are neither compared nor connected, so no
link within a bucket is lost, while a large group of copies is done after one
comparison each. Members that are left after the first centre are mostly less
similar than asked for. From then on outlines of the sets rule out such pairs
without losing a similar one, so that a large group of them costs few comparisons.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.components import SHIPPED_KEYS, connected_components, ship_if_small, stored

#: Least similarity of two sets, in percent.
SIMILAR = 75
#: Centres of a bucket in the second round, and how many times more it gets in each later one.
CENTRES = 64
#: Slots of an outline. Sets of more than about 900 members fill it, so larger sets have a finer one as well.
SLOTS = 512
#: Slots of the finer outline, which four times as many members fill, and members from which a set has it.
FINE, LARGE = 4 * SLOTS, 256
#: Members whose outlines are laid side by side at once, and the most parts that the buckets are dealt over for that.
PART_ROWS, PARTS = 500_000, 8


def similar(a: Column, b: Column) -> Column:
    """Whether two sets share ``SIMILAR`` percent of their union."""
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * SIMILAR


def close_in_size(a: Column, b: Column) -> Column:
    """Whether sets of ``a`` and ``b`` members can be similar."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILAR


def outline(hashes: np.ndarray) -> np.ndarray:
    """The size of a set of distinct hashes, then one bit for each slot: whether an odd number of them fall into it.

    A large set has the last three quarters of its finer outline behind that. The four quarters
    add up to the outline itself, so the first one follows from the rest.
    """
    odd = np.bincount((hashes % FINE).astype(np.intp), minlength=FINE) & 1
    quarters = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(4, -1)
    whole = np.append(np.int64(len(hashes)), np.bitwise_xor.reduce(quarters))
    return np.append(whole, quarters[1:]) if len(hashes) >= LARGE else whole


def outlines(found: list[np.ndarray]) -> pa.Array:
    """``array<long>`` of the given outlines."""
    return pa.array(found, pa.list_(pa.int64()))


def set_outline(hashes: Column) -> Column:
    """``array<long>``: the outline of a set that is an array of whole numbers."""

    @F.arrow_udf("array<long>")
    def outlined(sets: pa.Array) -> pa.Array:
        return outlines([outline(s.values.to_numpy().view(np.uint64)) for s in sets])

    return outlined(hashes.cast("array<long>"))


def close_in_outline(a: Column, b: Column) -> Column:
    """Whether sets with these outlines can be similar.

    Common members cancel out, so slots that differ are at most as many as the members that only one set has.
    """
    words = SLOTS // 64
    sizes = F.get(a, F.lit(0)) + F.get(b, F.lit(0))

    def few(differ: list[Column]) -> Column:
        return reduce(Column.__add__, map(F.bit_count, differ)) * (100 + SIMILAR) <= sizes * (100 - SIMILAR)

    unequal = [F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))) for i in range(1, 4 * words + 1)]
    whole, rest = unequal[:words], unequal[words:]
    first = [reduce(Column.bitwiseXOR, rest[i::words], whole[i]) for i in range(words)]
    small = F.least(F.get(a, F.lit(0)), F.get(b, F.lit(0))) < LARGE
    return close_in_size(F.get(a, F.lit(0)), F.get(b, F.lit(0))) & few(whole) & (small | few(first + rest))


def find_links(
    members: DataFrame, sets: DataFrame, likely: Callable[[Column, Column], Column] = close_in_size,
    alike: Callable[[Column, Column], Column] = similar, outlined: Callable[[Column], Column] = set_outline,
) -> DataFrame:
    """Links ``a, b`` that connect all similar ``members`` (``id, n, bucket``) of each bucket.

    ``sets`` has the ``hashes`` of each ``id``, or whatever ``alike`` compares. Only
    pairs whose values ``n`` are ``likely`` to belong to similar sets are looked up
    there; by default ``n`` is the size of a set. After the first centre of each
    bucket, the outlines that ``outlined`` makes of ``hashes`` take the place of ``n``.
    They are far larger than the rest of a member, so they join a part of the buckets at a time.
    """
    members = members.select("id", F.col("id").alias("component"), "n", "bucket", F.lit(0).cast("long").alias("rows"))
    links, lanes, shapes, parts = None, 1, None, 1
    while True:
        # At first one member leads all its buckets, so large groups are compared once; then each bucket has its own order.
        place = F.xxhash64("id") if links is None else F.xxhash64("bucket", "id")
        # Every member of a small bucket is a centre.
        lane = F.when(F.lit(links is not None) & (F.col("rows") <= lanes), place).otherwise(F.pmod(place, F.lit(lanes)))

        def centres_of(members: DataFrame, *columns: str) -> DataFrame:
            return members.groupBy("bucket", lane.alias("lane")).agg(F.min_by(F.struct("id", *columns), place).alias("centre"))

        def likely_pairs(part: int) -> DataFrame:
            some = members.where(F.pmod(F.xxhash64("bucket"), F.lit(parts)) == part) if parts > 1 else members
            # Spelled out, as the filters that Spark derives differ for members and centres, which would shuffle the outlines twice.
            some = some.join(shapes, "id").where("id is not null and component is not null and n is not null") if shapes else some
            return stored(
                some.alias("members").join(centres_of(some, "n", "component"), "bucket")
                # Two centres of a small bucket meet twice, and once is enough.
                .where((F.col("members.rows") == 0) | (F.col("members.rows") > lanes) | (F.col("members.id") < F.col("centre.id")))
                .where("members.component != centre.component").where(likely(F.col("members.n"), F.col("centre.n")))
                .select(
                    F.least("members.id", "centre.id").alias("a"), F.greatest("members.id", "centre.id").alias("b"),
                    F.least("members.component", "centre.component").alias("low"), F.greatest("members.component", "centre.component").alias("high"))
                .distinct(), "likely-pairs")

        pairs = reduce(DataFrame.union, [likely_pairs(part) for part in range(parts)])
        pairs = pairs.distinct() if parts > 1 else pairs
        wanted = ship_if_small(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), 2 * SHIPPED_KEYS)
        known = sets.join(wanted, "id", "left_semi")
        left, right = (known.select(F.col("id").alias(x), F.col("hashes").alias(f"set_{x}")) for x in "ab")
        found = stored(
            pairs.join(left, "a").join(right, "b").where(alike(F.col("set_a"), F.col("set_b"))).select("a", "b", "low", "high"), "similar-sets")
        new = found.select("a", "b")
        links = new if links is None else links.union(new)
        used = centres_of(members).groupBy("bucket").agg(F.collect_list("centre.id").alias("used"))
        rest = members.join(used, "bucket").where(~F.array_contains("used", F.col("id"))).select("id", "component", "bucket")
        if not found.isEmpty():
            # New links join the components of earlier rounds, so only those are looked at again.
            merged = connected_components(found.select(F.col("low").alias("a"), F.col("high").alias("b")))
            merged = merged.select(F.col("id").alias("component"), F.col("component").alias("joined"))
            rest = rest.join(merged, "component", "left").select("id", F.coalesce("joined", "component").alias("component"), "bucket")
        # Only buckets whose members are not all connected yet can hold another link.
        apart = rest.groupBy("bucket").agg(
            F.count("*").alias("rows"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        members = stored(rest.join(apart.select("bucket", "rows"), "bucket"), "members")
        rows = members.count()
        if not rows:
            return links
        if shapes is None:
            left = sets.join(ship_if_small(members.select("id").distinct(), 2 * SHIPPED_KEYS), "id", "left_semi")
            shapes = stored(left.select("id", outlined(F.col("hashes")).alias("n")), "outlines")
            likely = close_in_outline
        parts = min(PARTS, 1 + rows // PART_ROWS)
        lanes *= CENTRES
