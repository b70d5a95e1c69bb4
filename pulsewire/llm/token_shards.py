"""Token ids stored as wavelet matrices: compressed shards that answer access, rank and select.

A shard holds the ids of consecutive documents as one bit plane per binary
digit, the highest first; below each plane the ids whose digit is 0 come
before the others. A few running counts per plane make counting a token,
finding its places or reading one position take a few steps per plane, without
unpacking the ids. Spark writes one row per shard, so the files are committed
and retried like any other table.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ids in one shard; the document that crosses it stays whole.
SHARD_TOKENS = 1 << 20
#: Distinct words whose ids a worker remembers before it starts afresh.
CACHED_WORDS = 1_200_000
BLOCK = 512  # bits between two running counts of a plane

SHARDS = "first_doc long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, zeros array<long>, planes array<binary>"


class WaveletMatrix:
    """Ids of one shard as bit planes."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros, self.planes = n, zeros, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes = [], []
        digits = int(ids.max(initial=0)).bit_length()
        ids = ids.astype(np.uint16) if digits <= 16 else ids
        for digit in reversed(range(digits)):
            ones = (ids >> digit & 1).astype(bool)
            low = ids[~ones]
            zeros.append(len(low))
            planes.append(np.packbits(ones).tobytes())
            ids = np.concatenate((low, ids[ones]))
        return cls(len(ids), zeros, planes)

    def bits(self, plane: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.planes[plane], np.uint8), count=self.n).astype(bool)

    def to_ids(self) -> np.ndarray:
        """All ids in their order."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for plane in reversed(range(len(self.planes))):
            ones = self.bits(plane)
            above = np.empty_like(ids)
            above[~ones] = ids[: self.zeros[plane]]
            above[ones] = ids[self.zeros[plane] :] | ids.dtype.type(1 << (len(self.planes) - 1 - plane))
            ids = above
        return ids

    @lru_cache(maxsize=64)
    def _counts(self, plane: int) -> tuple[np.ndarray, np.ndarray]:
        """The plane's bits and the ones before each block of them."""
        ones = self.bits(plane)
        return ones, np.concatenate(([0], np.cumsum(np.add.reduceat(ones, np.arange(0, self.n, BLOCK), dtype=np.int64))))

    def _ones_before(self, plane: int, i: int) -> int:
        ones, counts = self._counts(plane)
        return int(counts[i // BLOCK] + ones[i // BLOCK * BLOCK : i].sum())

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for plane, zeros in enumerate(self.zeros):
            one, before = self._counts(plane)[0][i], self._ones_before(plane, i)
            value = value << 1 | int(one)
            i = zeros + before if one else i - before
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``stop`` lie below the last plane."""
        if value >> len(self.planes):
            return 0, 0
        begin = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones_before(plane, begin), self._ones_before(plane, stop)
            one = value >> (len(self.planes) - 1 - plane) & 1
            begin, stop = (zeros + a, zeros + b) if one else (begin - a, stop - b)
        return begin, stop

    def rank(self, value: int, stop: int | None = None) -> int:
        """How often ``value`` occurs before position ``stop``."""
        begin, end = self._range(value, self.n if stop is None else stop)
        return end - begin

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``value``, counted from 0."""
        begin, end = self._range(value, self.n)
        if not 0 <= k < end - begin:
            raise IndexError(f"{value} occurs {end - begin} times")
        i = begin + k
        for plane in reversed(range(len(self.planes))):
            ones, counts = self._counts(plane)
            one = i >= self.zeros[plane]
            nth = i - self.zeros[plane] if one else i
            before = counts if one else np.minimum(np.arange(len(counts)) * BLOCK, self.n) - counts
            block = int(np.searchsorted(before, nth, "right")) - 1
            part = ones[block * BLOCK : (block + 1) * BLOCK]
            i = block * BLOCK + int(np.flatnonzero(part == one)[nth - before[block]])
        return i


class WordEncoder:
    """Ids of texts by a tokenizer that never joins two words.

    The tokenizer's pattern drops white space and its normaliser maps single
    characters, so the ids of a text are those of its words in turn: each word
    goes through the library once and is then looked up.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = False
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of ``text``."""
        if any(s in text for s in self.specials):
            return self._ids([text])[0]
        words = text.replace("\n", " ").split(" ")
        known = self.words
        if missing := [w for w in set(words) if w not in known]:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
                missing = list(set(words))
            self.words.update(zip(missing, self._ids(missing)))
        return b"".join(map(self.words.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def build_shards(docs: DataFrame, tokenizer_file: str, end_id: int = 1, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Shards of the ids of all texts, each text followed by ``end_id``, in ascending ``doc_id`` order.

    A null text counts as empty; null ids come first; rows of one id follow
    each other by text.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        doc_ids: list[int | None] = []
        parts: list[bytes] = []

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            matrix = WaveletMatrix.of(ids)
            row = {
                "first_doc": doc_ids[0], "n_tokens": len(ids), "doc_ids": doc_ids.copy(),
                "doc_tokens": [len(p) // 4 for p in parts], "zeros": matrix.zeros, "planes": matrix.planes,
            }
            doc_ids.clear()
            parts.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema({
            "first_doc": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()),
            "doc_tokens": pa.list_(pa.int64()), "zeros": pa.list_(pa.int64()), "planes": pa.list_(pa.binary()),
        })
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text.as_py() or "") + end)
                held += len(parts[-1]) // 4
                if held >= shard_tokens:
                    yield shard()
                    held = 0
        if doc_ids:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(pack, SHARDS)


def read_documents(shards: DataFrame) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids`` (little-endian 32-bit integers).

    ``start`` counts the ids of all documents before it. Only the shards' sizes
    are put in order for that, never the documents.
    """
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "last_doc", "shard").rowsBetween(Window.unboundedPreceding, -1)
    keyed = shards.withColumn("shard", F.xxhash64("doc_ids", "doc_tokens", "zeros", "planes"))
    sizes = keyed.select("first_doc", F.element_at("doc_ids", -1).alias("last_doc"), "n_tokens", "shard")
    starts = sizes.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start")).dropDuplicates(["shard"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n, doc_ids, sizes_, zeros, planes = (c[row].as_py() for c in batch.columns)
                ids = WaveletMatrix(n, zeros, planes).to_ids().astype("<u4")
                ends = np.cumsum(sizes_)
                yield pa.record_batch({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(start + ends - sizes_, pa.int64()),
                    "n_tokens": pa.array(sizes_, pa.int64()),
                    "ids": pa.array([ids[e - s : e].tobytes() for s, e in zip(sizes_, ends)], pa.binary()),
                })

    return (
        keyed.join(starts, "shard").select("shard_start", "n_tokens", "doc_ids", "doc_tokens", "zeros", "planes")
        .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
    )


def _per_shard(shards: DataFrame, schema: str, answer) -> DataFrame:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield answer(row, WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"]))

    return shards.mapInArrow(ask, schema)


def count_token(shards: DataFrame, token: int) -> DataFrame:
    """``first_doc, n``: how often ``token`` occurs in each shard."""
    return _per_shard(shards, "first_doc long, n long", lambda row, m: pa.record_batch(
        {"first_doc": pa.array([row["first_doc"]], pa.int64()), "n": pa.array([m.rank(token)], pa.int64())}))


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """``doc_id, place``: every occurrence of ``token``, by document and position in it."""

    def places(row: dict, matrix: WaveletMatrix) -> pa.RecordBatch:
        ends = np.cumsum(row["doc_tokens"])
        at = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], np.int64)
        doc = np.searchsorted(ends, at, "right")
        begins = ends - row["doc_tokens"]
        return pa.record_batch({
            "doc_id": pa.array([row["doc_ids"][d] for d in doc], pa.int64()),
            "place": pa.array(at - begins[doc], pa.int64()),
        })

    return _per_shard(shards, "doc_id long, place long", places)


def write_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> DataFrame:
    """Write the shards of ``docs`` to the new folder ``path`` and return them as read back."""
    build_shards(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(path)
    return open_shards(docs.sparkSession, path)


def open_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
