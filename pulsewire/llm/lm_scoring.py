"""Log-probability of texts by a hashed maximum-entropy model over word classes.

The probability of a word is that of its class after the words before it, times
that of the word within its class:

* Classes: each of the most frequent words has its own, the end of a text too;
  all other words are classed by their last two bytes, which tell languages and
  forms apart.
* The class follows a softmax over hashed features: the classes one, one and
  two, two, and three places before. Weights are fitted by gradient steps over
  all training texts. The steps need only know how often each class follows each
  three others, which the workers count once.
* Within a class, words are as likely as their counts in all training texts,
  plus one; all words never seen share one more.

Word counts cover the whole corpus and stay distributed. Only words of more than
one in ``COMMON`` tokens, so at most ``COMMON`` words, travel to every worker;
texts look the others up by a shuffle on the word's hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.components import stored
from pulsewire.llm.word_hashes import hash_words, mix, word_edges

COMMON = 50_000
OWN, SHAPES = 31, 32
CLASSES = OWN + 1 + SHAPES
FEATURES = 4096
#: Gradient steps.
STEPS = 6
#: What can stand in a place before a word: a class, or nothing as the text begins.
PLACES = CLASSES + 1
#: Parts that words are dealt over for counts and look-ups, whatever the cluster: a text gets one answer from each at most.
PARTS = 256
#: Contexts scored at once.
CHUNK = 32_768

_U = np.uint64
END = np.array([0x5EED], _U)


def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and shape of each word of ``text`` and of its end."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(data):
        return END, np.zeros(1, np.int64)
    starts, ends = word_edges(data)
    small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    shapes = (small[ends - 1] * 131 + small[np.maximum(ends - 2, starts)] * 31) * 40503 % 65521 % SHAPES
    return np.append(hash_words(data, starts, ends), END), np.append(shapes, 0)


@dataclass
class Vocabulary:
    """What every worker knows of the word counts."""

    total: int
    distinct: int
    words: np.ndarray  # sorted hashes of the common words
    counts: np.ndarray
    classes: np.ndarray  # of the common words that have their own, or -1
    class_size: np.ndarray  # per shape: tokens, distinct words and one
    class_tokens: np.ndarray  # per class

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def classes_of(self, hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        at, common = self.find(hashes)
        own = np.where(common, self.classes[at], -1)
        return np.where(own >= 0, own, OWN + 1 + shapes)


def contexts(classes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number for the classes of the three places before each place; class ``CLASSES`` stands before a text."""
    found, before = np.zeros(len(classes), np.int64), classes
    for k in range(3):
        before = np.concatenate((classes[:1], before[:-1]))
        before[begins] = CLASSES
        found += before * PLACES**k
    return found


def features(contexts: np.ndarray) -> np.ndarray:
    """Weight rows of the four features of each of ``contexts``."""
    one, two, three = (contexts // PLACES**k % PLACES for k in range(3))
    keys = np.stack((one, 100 + one * 101 + two, 20_000 + two, 30_000 + three), axis=1)
    return (mix(keys.astype(_U)) % _U(FEATURES)).astype(np.int64)


def read_texts(texts: pa.Array, known: Vocabulary) -> tuple[np.ndarray, ...]:
    """Hashes, shapes, classes and contexts of all tokens of ``texts``, and where each text begins."""
    found = [tokens(t.as_py()) for t in texts]
    hashes, shapes = (np.concatenate([f[i] for f in found] or [END[:0]]) for i in (0, 1))
    sizes = np.array([len(f[0]) for f in found], np.int64)
    classes = known.classes_of(hashes, shapes.astype(np.int64))
    begins = np.cumsum(sizes) - sizes
    return hashes, shapes.astype(np.int64), classes, contexts(classes, begins), begins


def class_chances(rows: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability at each place."""
    scores = weights[rows[:, 0]] + bias
    for k in range(1, rows.shape[1]):
        scores += weights[rows[:, k]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _packed(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    part = (hashes % _U(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    return ((p, order[edges[p] : edges[p + 1]]) for p in np.flatnonzero(np.diff(edges)).tolist())


def _read(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def word_counts(texts: DataFrame, parts: int) -> DataFrame:
    """``part, hashes, counts, shapes``: how often each word occurs in ``texts``, one row per part of the hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(t.as_py()) for t in batch.column(0)]
            if not found:
                continue
            words, first, counts = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_counts=True)
            shapes = np.concatenate([f[1] for f in found])[first].astype(np.int8)
            for p, at in _packed(words, parts):
                yield pa.record_batch({
                    "part": pa.array([p], pa.int32()), "hashes": [words[at].tobytes()],
                    "counts": [counts[at].astype(np.int64).tobytes()], "shapes": [shapes[at].tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        words, first, of = np.unique(_read(table, "hashes", _U), return_index=True, return_inverse=True)
        counts = np.zeros(len(words), np.int64)
        np.add.at(counts, of, _read(table, "counts", np.int64))
        return pa.table({"part": table["part"][:1], "hashes": [words.tobytes()], "counts": [counts.tobytes()],
                         "shapes": [_read(table, "shapes", np.int8)[first].tobytes()]})

    schema = "part int, hashes binary, counts binary, shapes binary"
    return texts.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(lambda t: add(t), schema)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and the common words of ``counts``; the driver sees sums per part and at most ``COMMON`` words."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, shapes = np.frombuffer(row["counts"], np.int64), np.frombuffer(row["shapes"], np.int8)
                yield pa.record_batch({
                    "total": [int(n.sum())], "distinct": [len(n)],
                    "sizes": [np.concatenate((np.bincount(shapes, n, SHAPES), np.bincount(shapes, minlength=SHAPES))).tolist()]})

    parts = counts.mapInArrow(sums, "total long, distinct long, sizes array<double>")
    size = [F.sum(F.get("sizes", F.lit(k))).alias(f"size_{k}") for k in range(2 * SHAPES)]
    row = parts.agg(F.sum("total").alias("total"), F.sum("distinct").alias("distinct"), *size).first()
    total, distinct = row["total"] or 0, row["distinct"] or 0
    shape_tokens, shape_words = np.array([row[f"size_{k}"] or 0 for k in range(2 * SHAPES)], float).reshape(2, SHAPES)

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, n, shapes = (np.frombuffer(row[c], k) for c, k in (("hashes", _U), ("counts", np.int64), ("shapes", np.int8)))
                often = (n * COMMON > total) | (words == END)
                yield pa.record_batch({
                    "word": pa.array(words[often].view(np.int64)), "n": pa.array(n[often]), "shape": pa.array(shapes[often].astype(np.int64))})

    rows = counts.mapInArrow(common, "word long, n long, shape long").collect()
    words = np.array([r["word"] for r in rows] or END.view(np.int64), np.int64).view(_U)
    n, shapes = (np.array([r[c] for r in rows] or [0], np.int64) for c in ("n", "shape"))
    order = np.argsort(words)
    words, n, shapes = words[order], n[order], shapes[order]
    classes = np.full(len(words), -1)
    top = np.lexsort((words, -n))
    top = top[words[top] != END][:OWN]
    classes[top] = np.arange(len(top))
    classes[words == END] = OWN
    own = classes >= 0
    np.subtract.at(shape_tokens, shapes[own], n[own])
    np.subtract.at(shape_words, shapes[own], n[own] > 0)
    class_tokens = np.concatenate((np.bincount(classes[own], n[own], OWN + 1), shape_tokens))
    return Vocabulary(total, distinct, words, n, classes, shape_tokens + shape_words + 1, class_tokens)


def class_runs(texts: DataFrame, known: Vocabulary, parts: int = 64) -> DataFrame:
    """``part, runs, counts``: how often each class follows each context in ``texts``; a run is ``context * CLASSES + class``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES**3 * CLASSES, np.int32)
        for batch in batches:
            _, _, classes, before, _ = read_texts(batch.column(0), known)
            np.add.at(total, before * CLASSES + classes, 1)
        runs = np.flatnonzero(total)
        part = runs // CLASSES % parts
        for p in np.unique(part).tolist():
            own = runs[part == p]
            yield pa.record_batch({"part": pa.array([p], pa.int32()), "runs": [own.astype(np.int32).tobytes()], "counts": [total[own].tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        runs, of = np.unique(_read(table, "runs", np.int32), return_inverse=True)
        counts = np.bincount(of, _read(table, "counts", np.int32))
        return pa.table({"part": table["part"][:1], "runs": [runs.tobytes()], "counts": [counts.tobytes()]})

    schema = "part int, runs binary, counts binary"
    return texts.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(lambda table: add(table), schema)


def fit(runs: DataFrame, known: Vocabulary, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and class bias after ``steps`` gradient steps over all texts that ``runs`` were counted in."""
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    shares = known.class_tokens + 1  # without features, classes follow their shares
    bias = np.log(shares / shares.sum()).astype(np.float32)
    for _ in range(steps):

        def gradient(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            seen, expected = np.zeros((2, FEATURES, CLASSES))
            for batch in batches:
                for row in batch.to_pylist():
                    found, counts = np.frombuffer(row["runs"], np.int32).astype(np.int64), np.frombuffer(row["counts"])
                    before, first = np.unique(found // CLASSES, return_index=True)
                    places = features(before)
                    of = np.repeat(np.arange(len(before)), np.diff(first, append=len(found)))
                    chances = np.exp(class_chances(places, weights, bias)) * np.add.reduceat(counts, first)[:, None]
                    for column in places.T:
                        np.add.at(seen, (column[of], found % CLASSES), counts)
                        np.add.at(expected, column, chances)
            yield pa.record_batch({"seen": [seen.tobytes()], "expected": [expected.tobytes()]})

        seen, expected = np.zeros((2, FEATURES, CLASSES))
        for row in runs.coalesce(8).mapInArrow(gradient, "seen binary, expected binary").toLocalIterator():
            seen += np.frombuffer(row["seen"]).reshape(seen.shape)
            expected += np.frombuffer(row["expected"]).reshape(seen.shape)
        # The gradient, scaled by how often a feature speaks for a class.
        weights = weights + np.clip((seen - expected) / (expected + 5) / 2, -1, 1).astype(np.float32)
    return weights, bias


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs`` (``doc_id, text``).

    ``score`` is the model's log10 probability of the text and its end;
    ``base_score`` is that of a model of single words, add-one smoothed. A null
    text is an empty one. Both learn from ``training`` alone.
    """
    parts = PARTS
    counts = stored(word_counts(training, parts), "word-counts")
    known = vocabulary(counts)
    weights, bias = fit(stored(class_runs(training, known), "class-runs"), known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts, log_sizes = np.log10(known.counts + 1), np.log10(np.maximum(known.class_size, 1))
        for batch in batches:
            if not batch.num_rows:
                continue
            hashes, shapes, classes, before, begins = read_texts(batch.column(2), known)
            # Few contexts make up most of a text, so each is worked out once.
            met, of = np.unique(before, return_inverse=True)
            places = features(met)
            at, common = known.find(hashes)
            logs = np.where(common, log_counts[at], 0)
            chances = np.concatenate([class_chances(places[a : a + CHUNK], weights, bias) for a in range(0, len(places), CHUNK)])
            chance = chances[of, classes] / np.log(10)
            within = np.where(classes > OWN, logs - log_sizes[shapes], 0)
            add = lambda values: pa.array(np.add.reduceat(values, begins))
            yield pa.record_batch({
                "doc_id": batch.column(0), "row_key": batch.column(1),
                "n_tokens": pa.array(np.diff(begins, append=len(hashes))), "n_common": add((common & (known.counts[at] > 0)).astype(np.int64)),
                "logs": add(logs), "model": add(chance + within)})

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(t.as_py())[0] for t in batch.column(1)]
            if not found:
                continue
            hashes, row = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
            rare = ~known.find(hashes)[1]
            hashes, row, keys = hashes[rare], row[rare], batch.column(0).to_numpy()
            for p, at in _packed(hashes, parts):
                owners, sizes = np.unique(row[at], return_counts=True)
                yield pa.record_batch({"part": pa.array([p], pa.int32()), "keys": [keys[owners].tobytes()],
                                       "sizes": [sizes.astype(np.int32).tobytes()], "hashes": [hashes[at].tobytes()]})

    def look_up(asked: pa.Table, told: pa.Table) -> pa.Table:
        words, n = _read(told, "hashes", _U), _read(told, "counts", np.int64)
        keys, sizes, hashes = _read(asked, "keys", np.int64), _read(asked, "sizes", np.int32), _read(asked, "hashes", _U)
        found = np.zeros(len(hashes), np.int64)
        if len(words):
            at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            found = np.where(words[at] == hashes, n[at], 0)
        begins = np.cumsum(sizes) - sizes
        keys, first = np.unique(keys, return_index=True)  # rows that are equal ask the same
        if not len(keys):
            return pa.table({"row_key": pa.array([], pa.int64()), "n_rare": pa.array([], pa.int64()), "rare_logs": pa.array([], pa.float64())})
        return pa.table({"row_key": keys, "n_rare": np.add.reduceat(found > 0, begins, dtype=np.int64)[first],
                         "rare_logs": np.add.reduceat(np.log10(found + 1), begins)[first]})

    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    scored = keyed.mapInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, row_key long, n_tokens long, n_common long, logs double, model double")
    rare = (
        keyed.select("row_key", "text").mapInArrow(rare_words, "part int, keys binary, sizes binary, hashes binary")
        .groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(lambda a, b: look_up(a, b), "row_key long, n_rare long, rare_logs double")
        .groupBy("row_key").agg(F.sum("n_rare").alias("n_rare"), F.sum("rare_logs").alias("rare_logs"))
    )
    rare_logs = F.coalesce("rare_logs", F.lit(0.0))
    base = F.col("logs") + rare_logs - F.col("n_tokens") * float(np.log10(known.total + known.distinct + 1))
    return scored.join(rare, "row_key", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("model") + rare_logs).alias("score"))
