"""Removal of byte strings that an earlier document has already.

All 50-byte windows of all documents are compared, without sorting them all.
Every window has an anchor: the 20-byte string in it with the smallest hash, the
leftmost of equals. Equal windows have equal anchors, so

1. documents send the hashes of their anchors, and learn which occur in others;
2. they send the text around those shared anchors;
3. each task orders the windows there by a radix sort of limited depth: eight
   bytes a pass from the left, where windows that no other document shares drop
   out after each pass. Groups left after 50 bytes are exactly the repeated
   windows, and all but the earliest document lose them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.components import stored
from pulsewire.llm.word_hashes import mix

WINDOW, ANCHOR = 50, 20
#: Window starts that can share an anchor.
REACH = WINDOW - ANCHOR + 1
CONTEXT = WINDOW + REACH - 1
#: Anchors whose windows are sorted at once.
SORTED_AT_ONCE = 20_000

_U = np.uint64


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For UTF-8 bytes: the hash of each anchor, its first window start and its number of window starts."""
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((n,), "<u8", padded, strides=(1,))  # the eight bytes from each position on
    m = n - ANCHOR + 1
    hashes = eight[:m] * _U(0x9E3779B97F4A7C15)
    hashes ^= hashes >> _U(32)
    hashes += eight[8 : m + 8]
    hashes *= _U(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> _U(29)
    hashes += eight[12 : m + 12]
    hashes *= _U(0x165667B19E3779F9)
    hashes ^= hashes >> _U(32)
    # The position in the low bits makes a minimum tell where it is; equal hashes give the leftmost.
    low = _U((1 << m.bit_length()) - 1)
    least = hashes & ~low | np.arange(m, dtype=_U)
    size = 1
    while size * 2 <= REACH:
        least = np.minimum(least[: len(least) - size], least[size:])
        size *= 2
    if size < REACH:
        rest = REACH - size
        least = np.minimum(least[: len(least) - rest], least[rest:])
    at = (least & low).astype(np.int64)
    starts = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
    return hashes[at[starts]], starts, np.diff(starts, append=len(at))


def shared_hashes(table: pa.Table) -> pa.Table:
    """Of ``doc_ids, counts, hashes`` packed in rows: ``doc_id, hashes`` that occur in several documents."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), _U)
    ids = np.frombuffer(b"".join(table["doc_ids"].to_pylist()), np.int64)
    owner = np.repeat(ids, np.frombuffer(b"".join(table["counts"].to_pylist()), np.int32))
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(hashes[order]) != 0))) if len(order) else order
    docs = owner[order]
    several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts) if len(order) else order.astype(bool)
    shared = order[np.repeat(several, np.diff(starts, append=len(order)))]
    shared = shared[np.argsort(owner[shared], kind="stable")]
    found, begin = np.unique(owner[shared], return_index=True)
    parts = np.split(hashes[shared], begin[1:]) if len(found) else []
    return pa.table({"doc_id": pa.array(found, pa.int64()), "shared": pa.array([p.tobytes() for p in parts], pa.binary())})


def repeated_windows(contexts: np.ndarray, counts: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that an earlier document has: the context's row and the window's place in it.

    ``contexts`` has ``CONTEXT`` bytes a row, of which the first ``counts`` window starts count.
    """
    words = np.concatenate((contexts, np.zeros((len(contexts), -CONTEXT % 8), np.uint8)), axis=1).view("<u8")
    whole = counts.astype(_U)
    for column in words.T:
        whole = mix(whole ^ column) * _U(0x9E3779B97F4A7C15)
    _, same = np.unique(whole, return_inverse=True)
    first = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, same, docs)
    later = docs > first[same]  # an earlier document has all of this context
    gone_rows = np.repeat(np.flatnonzero(later), counts[later])
    gone_places = _count_up(counts[later])

    rows = np.repeat(np.flatnonzero(~later), counts[~later])
    places = _count_up(counts[~later])
    group = np.zeros(len(rows), np.int64)
    for depth in range(0, WINDOW, 8):
        if not len(rows):
            break
        width = min(8, WINDOW - depth)
        digit = np.zeros(len(rows), _U)
        for k in range(width):
            digit = digit << _U(8) | contexts[rows, places + depth + k]
        order = np.lexsort((digit, group))
        rows, places, digit, group = rows[order], places[order], digit[order], group[order]
        new = np.concatenate(([True], (np.diff(group) != 0) | (np.diff(digit) != 0)))
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        several = np.minimum.reduceat(docs[rows], starts) != np.maximum.reduceat(docs[rows], starts)
        stay = several[group]
        rows, places, group = rows[stay], places[stay], group[stay]
    if len(rows):
        starts = np.flatnonzero(np.concatenate(([True], np.diff(group) != 0)))
        earliest = np.repeat(np.minimum.reduceat(docs[rows], starts), np.diff(starts, append=len(rows)))
        rows, places = rows[docs[rows] > earliest], places[docs[rows] > earliest]
    return np.concatenate((gone_rows, rows)), np.concatenate((gone_places, places))


def _count_up(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    return ((p, order[edges[p] : edges[p + 1]]) for p in np.flatnonzero(np.diff(edges)).tolist())


def repeated_spans(docs: DataFrame, parts: int) -> DataFrame:
    """``doc_id, spans``: per row key, the first byte and the byte after each run to remove from ``docs``.

    ``docs`` has ``row_key, doc_id, text``, none of them null.
    """

    def send_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [np.unique(anchors(np.frombuffer(t.as_py().encode(), np.uint8))[0]) for t in batch.column(1)]
            if not found:
                continue
            hashes, row = np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found])
            for p, at in _by_part((hashes % _U(parts)).astype(np.int64), parts):
                owners, counts = np.unique(row[at], return_counts=True)
                yield pa.record_batch({
                    "part": pa.array([p], pa.int32()), "doc_ids": [ids[owners].tobytes()],
                    "counts": [counts.astype(np.int32).tobytes()], "hashes": [hashes[at].tobytes()],
                })

    def send_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, doc_id, text, lists in zip(*(batch.column(c) for c in ("row_key", "doc_id", "text", "shared"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                hashes, starts, counts = anchors(data)
                at = np.flatnonzero(np.isin(hashes, np.frombuffer(b"".join(lists.as_py()), _U)))
                rows.append((np.full(len(at), key.as_py()), np.full(len(at), doc_id.as_py()), starts[at], counts[at], hashes[at],
                             np.concatenate((data, np.zeros(CONTEXT, np.uint8)))[starts[at][:, None] + np.arange(CONTEXT)]))
            if not rows:
                continue
            keys, ids, starts, counts, hashes, texts = (np.concatenate(x) for x in zip(*rows))
            texts[np.arange(CONTEXT) >= (counts + WINDOW - 1)[:, None]] = 0
            for p, at in _by_part((mix(hashes) % _U(parts)).astype(np.int64), parts):
                yield pa.record_batch({
                    "part": pa.array([p], pa.int32()), "keys": [keys[at].tobytes()], "doc_ids": [ids[at].tobytes()],
                    "starts": [starts[at].tobytes()], "counts": [counts[at].astype(np.int8).tobytes()],
                    "hashes": [hashes[at].tobytes()], "texts": [texts[at].tobytes()],
                })

    def find_repeats(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        hashes = read("hashes", _U)
        order = np.argsort(hashes, kind="stable")
        keys, ids, starts = (read(c, np.int64)[order] for c in ("keys", "doc_ids", "starts"))
        counts = read("counts", np.int8)[order].astype(np.int64)
        texts = read("texts", np.uint8).reshape(-1, CONTEXT)
        groups = np.concatenate(([0], np.flatnonzero(np.diff(hashes[order])) + 1, [len(order)]))
        cuts = np.unique(groups[np.searchsorted(groups, np.arange(0, len(order) + SORTED_AT_ONCE, SORTED_AT_ONCE).clip(max=len(order)))])
        found_keys, found = [], []
        for a, b in zip(cuts, cuts[1:]):
            rows, places = repeated_windows(texts[order[a:b]], counts[a:b], ids[a:b])
            found_keys.append(keys[a:b][rows])
            found.append((starts[a:b][rows] + places).astype(np.int64))
        of = np.concatenate(found_keys) if found else np.zeros(0, np.int64)
        at = np.concatenate(found) if found else np.zeros(0, np.int64)
        by_key = np.lexsort((at, of))
        of, at = of[by_key], at[by_key]
        # Window starts in a row become one run: its first start and the byte after its last window.
        new = np.flatnonzero(np.concatenate(([True], (np.diff(of) != 0) | (np.diff(at) > 1)))) if len(of) else by_key
        last = np.append(new[1:], len(of)) - 1 if len(of) else by_key
        runs = np.stack((at[new], at[last] + WINDOW), axis=1)
        names, begin = np.unique(of[new], return_index=True)
        owners = ids[np.argsort(keys, kind="stable")][np.searchsorted(np.sort(keys), names)] if len(names) else names
        spans = np.split(runs.ravel(), 2 * begin[1:]) if len(names) else []
        return pa.table({"doc_id": pa.array(owners, pa.int64()), "row_key": pa.array(names, pa.int64()),
                         "spans": pa.array(spans, pa.list_(pa.int64()))})

    # Later copies of a whole text lose all of it, and the first copy answers for them.
    rows = docs.select("doc_id", "row_key", F.octet_length("text").alias("n"), F.sha2("text", 256).alias("text_hash"))
    first = rows.groupBy("text_hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    copies = rows.join(first, "text_hash").where(f"doc_id > first and n >= {WINDOW}")
    other_rows = rows.groupBy("doc_id").agg(F.count("*").alias("rows"))
    whole = copies.groupBy("doc_id").agg(F.count("*").alias("copies")).join(other_rows, "doc_id").where("rows = copies").select("doc_id")

    sent = docs.select("doc_id", "text").mapInArrow(send_hashes, "part int, doc_ids binary, counts binary, hashes binary")
    # Each step's result is written down, so that its shuffled hashes and texts leave the disk before the next one's come.
    shared = stored(sent.groupBy("part").applyInArrow(lambda t: shared_hashes(t), "doc_id long, shared binary"), "shared-anchors")
    asked = docs.join(shared.groupBy("doc_id").agg(F.collect_list("shared").alias("shared")).join(whole, "doc_id", "left_anti"), "doc_id")
    contexts = asked.select("row_key", "doc_id", "text", "shared").mapInArrow(
        send_contexts, "part int, keys binary, doc_ids binary, starts binary, counts binary, hashes binary, texts binary")
    spans = contexts.groupBy("part").applyInArrow(lambda t: find_repeats(t), "doc_id long, row_key long, spans array<long>")
    all_of_it = F.array(F.lit(0).cast("long"), F.col("n").cast("long"))
    spans = spans.union(copies.select("doc_id", "row_key", all_of_it)).select("doc_id", F.struct("row_key", "spans").alias("span"))
    return stored(spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "repeated-spans")


def remove_repeats(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (``binary``) of every row of ``docs`` (``doc_id, text``).

    Bytes in a 50-byte string that also starts in a document with a smaller id
    are removed. A null text is empty. Rows without an id stay whole and take
    nothing from others; rows of one id take nothing from each other. ``parts``
    is the number of tasks that compare windows, by default four for each of the
    session's shuffle partitions.
    """
    parts = parts or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    known = keyed.where("doc_id is not null")
    spans = repeated_spans(known, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, key, text, found in zip(*(batch.column(c).to_pylist() for c in range(4))):
                data = text.encode()
                runs = np.array([x for s in found or [] if s["row_key"] == key for x in s["spans"]], np.int64).reshape(-1, 2)
                if not len(runs):
                    rows.append((doc_id, len(data), 0, 0, data))
                    continue
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, runs[:, 0], 1)
                np.add.at(depth, runs[:, 1], -1)
                gone = np.cumsum(depth)[:-1] > 0
                n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(data), int(gone.sum()), n_spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
            kinds = (pa.int64(),) * 4 + (pa.binary(),)
            yield pa.record_batch({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds))})

    joined = known.join(spans, "doc_id", "left").select("doc_id", "row_key", "text", "spans")
    joined = joined.union(keyed.where("doc_id is null").select("doc_id", "row_key", "text", F.lit(None)))
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
