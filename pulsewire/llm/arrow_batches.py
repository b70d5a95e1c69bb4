"""Bounds for the Arrow batches that Python workers receive."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

#: Bytes of one Arrow batch sent to a Python worker; a single longer row still travels whole.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession, max_bytes: int = BATCH_BYTES) -> None:
    """Cut Arrow batches by size, so that long texts do not add up to thousands in one batch."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(max_bytes))


def runs_of_texts(texts: list[str | None], max_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges covering ``texts``, each of about ``max_chars`` characters and of one text at least."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
