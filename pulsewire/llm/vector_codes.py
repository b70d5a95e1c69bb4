"""Product quantisation of vectors in whole numbers, with distances memoised by grid cell.

Vectors are cut into equal parts, and each part is replaced by the nearest
entry of a small codebook for its position. To find it, space is divided into
boxes. For each box that occurs, the entries that can be nearest to anything in
it are worked out once: an entry is left out if even its closest point of the box is
farther than the farthest point is from another entry. Only the others are
compared with the parts in that box, so results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.components import stored

#: Boxes remembered per codebook in a task; when full, it starts afresh.
REMEMBERED_BOXES = 1 << 14


def is_finite(vector: Column) -> Column:
    """Whether a vector, and every component of it, is there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)``; as Python's unbounded integers where squared distances would not fit 64 bits."""
    scaled = np.floor(vectors * float(scale))
    if np.abs(scaled).max(initial=0) * 2 * max(1, scaled.shape[-1]) ** 0.5 < 2**31:
        return scaled.astype(np.int64)
    return np.array([int(x) for x in scaled.ravel()], dtype=object).reshape(scaled.shape)


class Codebook:
    """Entries for one part position, and the boxes seen so far with the entries that can be nearest there."""

    def __init__(self, entries: list[list[int]]):
        self.entries = np.array(entries, dtype=object)
        if np.abs(self.entries).max(initial=0) < 2**31:
            self.entries = self.entries.astype(np.int64)
        # Eight boxes across the codebook: small enough to rule most entries out even in eight dimensions.
        self.width = max(1, int(self.entries.max() - self.entries.min()) // 8)
        self.boxes: dict[tuple, np.ndarray] = {}

    def possible(self, boxes: np.ndarray) -> np.ndarray:
        """For each box, which entries no other entry beats everywhere in it."""
        keys = [tuple(b) for b in boxes.tolist()]
        new = [i for i, key in enumerate(keys) if key not in self.boxes]
        if len(self.boxes) + len(new) > REMEMBERED_BOXES:
            self.boxes, new = {}, list(range(len(keys)))
        if new:
            low = boxes[new][:, None, :] * self.width
            high = low + self.width - 1
            below, above = low - self.entries, self.entries - high
            nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
            farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
            for i, kept in zip(new, nearest <= farthest.min(axis=1)[:, None]):
                self.boxes[keys[i]] = kept
        return np.array([self.boxes[key] for key in keys], dtype=bool)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each part, the lower of equals, and its squared distance."""
        boxes = parts // self.width
        mixed = (boxes * np.array([pow(1_000_003, i, 2**61) for i in range(parts.shape[1])])).sum(axis=1)
        _, first, group = np.unique(mixed, return_index=True, return_inverse=True)
        kept = self.possible(boxes[first])[group]
        kept[(boxes[first][group] != boxes).any(axis=1)] = True  # another box with the same hash
        best, index = np.full(len(parts), -1, dtype=parts.dtype), np.zeros(len(parts), np.int64)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(kept[:, entry])
            distance = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
            closer = (best[rows] < 0) | (distance < best[rows])
            best[rows[closer]], index[rows[closer]] = distance[closer], entry
        return index, best


def parts_of(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Whole components of a column of equally long vectors, as (row, part, component)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return whole(values.reshape(len(column), parts, -1), scale)


def move_entries(vectors: DataFrame, books: list[list[list[int]]], scale: int) -> list[list[list[int]]]:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; entries without parts stay.

    Tasks add up their parts exactly; Spark adds up the tasks' sums, and only one sum per component returns.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books]
        sums = np.zeros((len(books), len(books[0]), len(books[0][0]) + 1), dtype=object)
        for batch in batches:
            if batch.num_rows:
                rows = parts_of(batch.column(0), len(books), scale)
                for p, codebook in enumerate(codebooks):
                    index, _ = codebook.nearest(rows[:, p])
                    for entry in np.unique(index):
                        own = rows[index == entry, p]
                        sums[p, entry] += np.array([*own.sum(axis=0).tolist(), len(own)], dtype=object)
        at = np.argwhere(sums[:, :, -1] > 0)
        yield pa.record_batch({
            "part": pa.array(at[:, 0], pa.int32()), "entry": pa.array(at[:, 1], pa.int32()),
            "sums": pa.array([[str(x) for x in sums[p, e]] for p, e in at], pa.list_(pa.string())),
        })

    totals = (
        vectors.select("vector").mapInArrow(add_up, "part int, entry int, sums array<string>")
        .select("part", "entry", F.posexplode("sums").alias("at", "value"))
        .groupBy("part", "entry", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"))
    )
    moved = {(r.part, r.entry, r["at"]): int(r.total) for r in totals.collect()}
    size = len(books[0][0])
    return [
        [[moved[p, e, i] // moved[p, e, size] for i in range(size)] if (p, e, size) in moved else entry for e, entry in enumerate(book)]
        for p, book in enumerate(books)
    ]


def codebooks_digest(books: list[list[list[int]]]) -> str:
    """SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def encode_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, list[list[list[int]]]]:
    """``vec_id, label, code, error`` of every usable row of ``vec_id, vector, label``, and the codebooks.

    Components become ``floor(scale * x)``. Codebooks start as the parts of the
    ``entries`` smallest ids (all, if fewer) and move ``rounds`` times to the mean of the parts nearest to them;
    equally near entries rank by index. ``code`` holds two hex digits per part and
    ``error`` the squared distances added up, null if that exceeds 64 bits.
    Rows whose id or vector is null, or whose vector holds null or non-finite components, are left out, as are
    vectors that are not as long as that of the smallest id or cannot be cut evenly. Repeated rows count as
    often as they occur. Without usable rows, there are no codes and no codebooks.
    """
    length = F.size("vector")
    usable = vectors.select(F.col("vec_id").cast("long"), "vector", "label").where(
        F.col("vec_id").isNotNull() & is_finite(F.col("vector")) & (length > 0) & (length % parts == 0))
    schema = "vec_id long, label string, code string, error long"
    schema = schema.replace("label string", f"label {vectors.schema['label'].dataType.simpleString()}")
    first = usable.orderBy("vec_id", "vector").first()
    if first is None:
        return vectors.sparkSession.createDataFrame([], schema), []
    usable = usable.where(length == len(first.vector))
    start = whole(np.array([r.vector for r in usable.orderBy("vec_id", "vector").limit(entries).collect()], np.float64), scale)
    books = [[row.tolist() for row in part] for part in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        books = move_entries(usable, books, scale)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = parts_of(batch.column(1), parts, scale)
            found = [codebook.nearest(rows[:, p]) for p, codebook in enumerate(codebooks)]
            codes = ["".join(f"{i:02x}" for i in row) for row in np.stack([index for index, _ in found], axis=1).tolist()]
            errors = sum(distance.astype(object) for _, distance in found)
            yield pa.record_batch({
                "vec_id": batch.column(0), "label": batch.column(2), "code": pa.array(codes, pa.string()),
                "error": pa.array([e if e < 2**63 else None for e in errors], pa.int64()),
            })

    return stored(usable.mapInArrow(encode, schema), "vector-codes"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the errors of all rows with the same label added up, null labels together."""
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
