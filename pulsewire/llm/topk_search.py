"""Exact nearest vectors by inner product, as matrix products of blocks.

Rows are packed into blocks, one matrix a row. Every block of queries meets
every block of candidates in one matrix product, which keeps only the best
``k`` of each query; these short lists then merge per query. Queries travel,
candidates are dealt out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one block: a product of two blocks takes 32 MB.
BLOCK_ROWS = 2048
BLOCKS = "dim int, ids binary, matrix binary"


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component as a double; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def blocks_of(vectors: DataFrame, rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack ``(vec_id long, vector array<double>)`` into matrices of at most ``rows`` rows of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            rows_held = held.pop(dim)
            ids = np.array([r[0] for r in rows_held], np.int64)
            matrix = np.array([r[1] for r in rows_held], np.float64)
            return pa.record_batch(
                {"dim": pa.array([dim], pa.int32()), "ids": [ids.tobytes()], "matrix": [matrix.tobytes()]}
            )

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values.to_numpy(zero_copy_only=False)
                held.setdefault(len(values), []).append((vec_id, values))
                if len(held[len(values)]) == rows:
                    yield block(len(values))
        for dim in list(held):
            yield block(dim)

    return vectors.mapInArrow(pack, BLOCKS)


def best_of_blocks(k: int):
    """For pairs of blocks, the ``k`` best candidates of each query in the block."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                q_ids, c_ids = np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.ids, np.int64)
                q = np.frombuffer(row.query_matrix).reshape(len(q_ids), row.dim)
                c = np.frombuffer(row.matrix).reshape(len(c_ids), row.dim)
                order = np.argsort(c_ids, kind="stable")  # so that equal scores keep the smaller id
                c_ids, c = c_ids[order], c[order]
                largest = max(1, row.dim) * np.abs(q).max(initial=0) * np.abs(c).max(initial=0)
                exact = largest < 2**53  # beyond that, doubles would round
                scores = q @ c.T if exact else q.astype(np.int64) @ c.astype(np.int64).T
                lowest = -np.inf if exact else np.iinfo(np.int64).min
                own = q_ids[:, None] == c_ids[None, :]
                scores[own] = lowest
                n = min(k, len(c_ids))
                # Everything above the n-th best score, then the first ids among its equals.
                floor = np.partition(scores, len(c_ids) - n, axis=1)[:, len(c_ids) - n]
                at, col = np.nonzero((scores >= floor[:, None]) & ~own)
                rank = np.lexsort((c_ids[col], -scores[at, col], at))
                at, col = at[rank], col[rank]
                place = np.arange(len(at)) - np.searchsorted(at, at)
                at, col = at[place < n], col[place < n]
                yield pd.DataFrame(
                    {"query_id": q_ids[at], "vec_id": c_ids[col], "score": scores[at, col].astype(np.int64)}
                )

    return search


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5, groups: int | None = None) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id`` and ``vector`` (``array<double>`` of whole
    numbers). A row whose id or vector is null takes no part, a query never meets
    candidates of its own id, and vectors meet only those of their own length.
    Equal scores rank by the smaller id. ``groups`` is the number of parts that
    candidate blocks are dealt to (by default, the session's shuffle partitions).
    """
    spark = candidates.sparkSession
    groups = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), "vector").where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())

    tiles = blocks_of(usable(candidates)).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = (
        blocks_of(usable(queries).coalesce(max(1, groups // 8)))
        .select("dim", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    )
    best = tiles.join(asked, ["part", "dim"]).drop("part").mapInPandas(best_of_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
