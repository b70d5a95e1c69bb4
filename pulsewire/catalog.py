"""Named input tables in one folder, one Parquet dataset per table.

A tables folder holds ``<name>.parquet`` for each input: the two topics as a
message broker delivers them (``post_topic``, ``order_topic``), the replayed
post archive, the captured live feed, bank accounts, text corpus lines and the
sentiment lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewire.session import is_folder


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``; filters and projections prune the scan."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its files, which may grow."""
    path = table_path(base, name)
    rows = spark.readStream.schema(read_table(spark, base, name).schema)
    # A stream reads folders, so a single file is picked by its name.
    return rows.parquet(path) if is_folder(spark, path) else rows.option("pathGlobFilter", f"{name}.parquet").parquet(base)
