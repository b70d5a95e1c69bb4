"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its runs of five words. One hash per run serves all
bins of the signature: a bin holds the smallest hash of its range, and an empty
bin borrows from a full one that only the bin's number and the full bins decide
(optimal densification). Bands of the signature are bucket keys. Equal sets are
one class from the start. All similar classes of a bucket are linked, which is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.components import connected_components, cut_lineage
from pulsewire.llm.similar_sets import find_links
from pulsewire.llm.word_hashes import mix, run_hashes, word_hashes

WORDS = 5
#: Two documents at the lowest similarity share no bucket once in four million cases.
BANDS, ROWS = 40, 4


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words."""
    return np.unique(run_hashes(word_hashes(text or ""), WORDS))


@lru_cache(maxsize=1)
def _bins() -> tuple[np.ndarray, np.ndarray]:
    """The lower edge of each bin, and for each bin the order in which it asks others for a value."""
    n = BANDS * ROWS
    edges = np.array([(i << 64) // n for i in range(n)], np.uint64)
    rng = np.random.default_rng(5)
    return edges, np.array([rng.permutation(n) for _ in range(n)])


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty sorted set."""
    edges, donors = _bins()
    first = np.searchsorted(hashes, edges)
    full = np.diff(first, append=len(hashes)) > 0
    values = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~full)
    if len(empty):
        ask = donors[empty]
        values[empty] = values[ask[np.arange(len(empty)), full[ask].argmax(1)]]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in values.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) ^ row)
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_hash, bands`` of every row; no bands for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, whole, bands = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py())
                sizes.append(len(found))
                # Two sums over the mixed members tell sets apart as 128 bits do.
                whole.append(mix(found).sum(dtype=np.uint64).tobytes() + mix(found ^ np.uint64(77)).sum(dtype=np.uint64).tobytes())
                bands.append(band_keys(found) if len(found) else [])
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                "set_hash": pa.array(whole, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64())),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, bands array<long>"
    )


def shingle_set(text: Column) -> Column:
    """``array<long>``: the set of ``text``."""

    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py()).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return sets(text)


def document_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links ``a, b`` between classes (``doc_id, n_shingles, bands``)."""
    members = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1").select("bucket")
    members = cut_lineage(members.join(shared, "bucket"))
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = cut_lineage(
        docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
        .select(F.col("doc_id").alias("id"), shingle_set(F.col("text")).alias("hashes"))
    )
    return find_links(members, sets)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id of all documents reached over links. An
    empty, blank or null text links with nothing. A row without an id has no
    component and is kept.
    """
    signed = cut_lineage(signatures(docs))
    usable = signed.where("doc_id is not null and n_shingles > 0")
    same = usable.groupBy("set_hash").agg(F.min("doc_id").alias("class_id"))
    chosen = same.select(F.col("class_id").alias("doc_id"))
    links = document_links(docs, usable.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id", "set_hash"]))
    group = connected_components(links).select(F.col("id").alias("class_id"), "component")
    classes = same.join(group, "class_id", "left").select(
        "set_hash", F.coalesce("component", "class_id").alias("component_id"))
    # Documents with equal sets share a row of classes; one hash may stand for many of them.
    placed = usable.join(classes, "set_hash").select("doc_id", "n_shingles", "component_id")
    alone = signed.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; columns stay as they are."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
