"""Lines that repeat across documents, exactly or nearly, with one line of each group kept.

A line is the set of its character shingles, which start at every offset, so one
edit changes only the few around it in any script. MinHash values of the set are
cut into bands, and lines that share a band's bucket are compared: first by a
sketch of one bit per value, then exactly, on all their shingles. Connected lines
form a group. Most buckets hold a single line. They are shuffled once, packed into
arrays, and go no further; only lines that share one are sketched and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.components import SHIPPED_KEYS, connected_components, ship_if_small, stored
from pulsewire.llm.similar_sets import SIMILAR, find_links, outline, outlines
from pulsewire.llm.word_hashes import mix

#: Characters of a shingle: two pairs.
SHINGLE = 4
#: Bands of a signature and values of each. Lines at the lowest similarity share a bucket in 98.7 % of all cases, those at 0.8 in 99.9 %.
BANDS, ROWS = 22, 6
#: Values of which a sketch holds a bit.
SKETCH = 128
#: Bits in which the sketches of similar lines differ at most: 16 are expected at the lowest similarity, give or take 4.
MOST_UNEQUAL = 36
#: Characters that are signed at once.
BLOCK = 100_000
#: Parts that the buckets are dealt over, at least; a part of the buckets of 30 GB of text takes about 80 MB.
PARTS = 512


def plain(line: Column) -> Column:
    """The line as it is compared: in lower case, without white space around it."""
    return F.lower(F.btrim(line, F.lit(" \t\r\f\v\u00a0")))


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of non-empty ``lines``, as if blanks stood around each, end to end, and their number per line."""
    blanks = " " * (SHINGLE - 1)
    text = np.frombuffer((blanks + blanks.join(lines) + blanks).encode("utf-32-le", "surrogatepass"), np.uint32)
    # Each line has as many shingles as characters and blanks before it, so those of all lines lie end to end.
    pairs = text[:-1].astype(np.uint64) << np.uint64(32) | text[1:]
    return mix(mix(pairs[: 2 - SHINGLE]) ^ pairs[SHINGLE - 2 :]).astype(np.uint32), np.array([len(line) + SHINGLE - 1 for line in lines])


def _signatures(lines: list[str], values: int = BANDS * ROWS) -> np.ndarray:
    """The first ``values`` MinHash values of non-empty lines, one column for each line."""
    hashes, sizes = _shingles(lines)
    starts = np.cumsum(sizes) - sizes
    factors, offsets = np.random.default_rng(3).integers(0, 1 << 32, (2, BANDS * ROWS), np.uint32)
    found, hashed = np.empty((values, len(lines)), np.uint32), np.empty_like(hashes)
    for k, (factor, offset) in enumerate(zip(factors[:values] | np.uint32(1), offsets)):
        np.multiply(hashes, factor, out=hashed)
        np.add(hashed, offset, out=hashed)
        np.minimum.reduceat(hashed, starts, out=found[k])
    return found


def _blocks(lines: list[str]) -> Iterator[list[str]]:
    """``lines`` in order, in blocks that fit the processor's cache; a longer line is a block of its own."""
    block, size = [], 0
    for line in lines:
        if block and size + len(line) > BLOCK:
            yield block
            block, size = [], 0
        block.append(line)
        size += len(line) + SHINGLE
    if block:
        yield block


def _band_keys(lines: list[str]) -> np.ndarray:
    """Bucket keys of non-empty lines, one row for each band."""
    found = np.concatenate([_signatures(block) for block in _blocks(lines)], axis=1)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(lines), axis=1)
    for row in found.reshape(BANDS, ROWS, -1).transpose(1, 0, 2):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) ^ row)
    return keys


def _shared(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and id of the members of each key that several ids have; a bucket is named by its members."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    again = keys[1:] == keys[:-1]
    some = np.append(again, False) | np.append(False, again)[: len(keys)]
    keys, ids = keys[some], ids[some]
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
    keys, ids = keys[first], ids[first]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if not len(begins):
        return ids, ids
    sizes = np.diff(begins, append=len(keys))
    names = np.repeat(mix(np.add.reduceat(mix(ids.view(np.uint64)), begins)), sizes).view(np.int64)
    several = np.repeat(sizes > 1, sizes)
    return names[several], ids[several]


def shared_buckets(lines: DataFrame) -> DataFrame:
    """``bucket, id`` of all ``lines`` (``id, line``) that share a band with another one.

    Buckets with the same members are one, and copies of a line are one member.
    """
    parts = max(PARTS, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            keys = _band_keys(batch.column(1).take(pa.array(first)).to_pylist()).ravel()
            part = (keys % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.uint32)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            # The part and 32 more bits tell buckets apart; the few that fall together only cost a comparison.
            keys, owners = (keys[order] >> np.uint64(32)).astype(np.uint32), ids[order % len(ids)]
            full = np.flatnonzero(np.diff(edges))
            yield pa.record_batch({
                "part": pa.array(full, pa.int32()),
                "keys": pa.array([keys[edges[p] : edges[p + 1]].tobytes() for p in full], pa.binary()),
                "ids": pa.array([owners[edges[p] : edges[p + 1]].tobytes() for p in full], pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        keys, ids = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("keys", np.uint32), ("ids", np.int64)))
        buckets, ids = _shared(keys, ids)
        return pa.table({"bucket": pa.array(buckets, pa.int64()), "id": pa.array(ids, pa.int64())})

    packed = lines.select("id", "line").mapInArrow(pack, "part int, keys binary, ids binary")
    return packed.groupBy("part").applyInArrow(lambda table: match(table), "bucket long, id long").distinct()


def sketch(line: Column) -> Column:
    """``array<long>``: one bit of each of 128 MinHash values of a non-empty line."""

    @F.arrow_udf("array<long>")
    def sketches(lines: pa.Array) -> pa.Array:
        found = [_signatures(block, SKETCH) & 1 for block in _blocks(lines.to_pylist())]
        if not found:
            return pa.array([], pa.list_(pa.int64()))
        bits = np.packbits(np.concatenate(found, axis=1).astype(np.uint8).T.copy(), axis=1).view(np.int64)
        return pa.FixedSizeListArray.from_arrays(pa.array(bits.ravel()), 2).cast(pa.list_(pa.int64()))

    return sketches(line)


def _similar_block(a: list[str], b: list[str]) -> np.ndarray:
    """Whether the shingle sets of ``a[i]`` and ``b[i]`` are similar, for each ``i``."""

    def members(lines: list[str]) -> np.ndarray:
        hashes, sizes = _shingles(lines)
        return np.unique(np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(32), sizes) | hashes)

    def count(found: np.ndarray) -> np.ndarray:
        return np.bincount((found >> np.uint64(32)).astype(np.int64), minlength=len(a))

    left, right = members(a), members(b)
    both = np.sort(np.concatenate((left, right)), kind="stable")
    shared = count(both[1:][both[1:] == both[:-1]])
    return shared * 100 >= (count(left) + count(right) - shared) * SIMILAR


def similar_lines(a: Column, b: Column) -> Column:
    """Whether two non-empty lines share ``SIMILAR`` percent of all their shingles."""

    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        right, done, found = right.to_pylist(), 0, []
        for block in _blocks(left.to_pylist()):
            found.append(_similar_block(block, right[done : done + len(block)]))
            done += len(block)
        return pa.array(np.concatenate(found) if found else [], pa.bool_())

    return compare(a, b)


def line_outline(line: Column) -> Column:
    """``array<long>``: the outline of the shingle set of a non-empty line."""

    @F.arrow_udf("array<long>")
    def outlined(lines: pa.Array) -> pa.Array:
        return outlines([outline(np.unique(_shingles([line])[0])) for line in lines.to_pylist()])

    return outlined(line)


def likely(a: Column, b: Column) -> Column:
    """Whether two sketches agree as often as those of similar lines do; one in a million of those does not."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1])) <= MOST_UNEQUAL


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line`` of every line that is not blank, numbered from 0 within its text."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("doc_id", "line_no", plain(F.col("line")).alias("line")).where("line != ''")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, group_id, kept`` of every line that has an equal or similar one.

    The first line of a group, by document id and line number, is kept. Blank
    lines, null texts and lines that resemble no other have no row here. A row
    without an id loses no line and takes none from others.
    """
    lines = document_lines(docs.where(F.col("doc_id").isNotNull())).withColumn("id", F.xxhash64("line"))
    placed = lines.select("doc_id", "line_no", F.col("id").alias("line_hash"))
    same = placed.groupBy("line_hash").agg(F.count("*").alias("rows"))

    members = stored(shared_buckets(lines), "line-buckets")
    wanted = ship_if_small(members.select("id").distinct(), 2 * SHIPPED_KEYS)  # single numbers, which take half the space
    texts = lines.join(wanted, "id", "left_semi").groupBy("id").agg(F.min("line").alias("line"))
    texts = stored(texts.select("id", "line", sketch(F.col("line")).alias("n")), "shared-lines")
    members = stored(members.join(texts.select("id", "n"), "id"), "line-members")
    links = find_links(members, texts.select("id", F.col("line").alias("hashes")), likely, similar_lines, line_outline)
    group = connected_components(links).select(F.col("id").alias("line_hash"), F.col("component").alias("group_id"))

    groups = same.where("rows > 1").select("line_hash").union(group.select("line_hash")).distinct()
    groups = groups.join(group, "line_hash", "left").withColumn("group_id", F.coalesce("group_id", "line_hash"))
    repeated = stored(placed.join(groups, "line_hash").drop("line_hash"), "repeated-lines")
    place = F.struct("doc_id", "line_no")
    heads = repeated.groupBy("group_id").agg(F.min(place).alias("head"))
    return repeated.join(heads, "group_id").select("doc_id", "line_no", "group_id", (place == F.col("head")).alias("kept"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated line only where it comes first; columns stay as they are.

    ``n_chars``, if there, follows the text. Documents of which nothing is left
    go; those that were blank or null before stay.
    """
    gone = repeated_lines(docs).where("not kept").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_gone"))
    lines = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(stay, lambda i: all_lines[i]), "\n"))[0])
    joined = docs.join(gone, F.col("doc_id") == F.col("_id"), "left").withColumn("_text", text)
    joined = joined.where(F.col("_gone").isNull() | F.col("_text").rlike(r"\S"))
    changed = {"text": F.col("_text"), "n_chars": F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("_text")) if "n_chars" in docs.columns else None}
    return joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])
