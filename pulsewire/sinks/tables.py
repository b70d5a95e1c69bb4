"""Idempotent per-batch table writes for streaming sinks.

A micro-batch is written to its own ``batch_id=<n>`` folder with overwrite, so
a batch that is replayed after a failure (Structured Streaming re-runs the last
uncommitted batch with the same id and the same data) replaces its earlier,
possibly partial, output instead of adding to it: every row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch as partition ``batch_id`` of ``table``, replacing any earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{table}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches of ``table`` with their ``batch_id``; empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(table)
    except Exception as e:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], full)
        raise


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of each key in a changelog: the row of its highest ``batch_id``.

    This is the upsert-by-key view of an append-only changelog, computed with a
    partially aggregated ``max_by``, so a key updated in many batches is
    reduced in every task before the shuffle.
    """
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return changelog.groupBy(*keys).agg(latest).select(*keys, "_v.*")
