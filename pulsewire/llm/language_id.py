"""Language identification by error-correcting output codes.

Every language gets a codeword of bits. One binary classifier per bit looks at
hashed byte n-grams and says how strongly the text speaks for a 1 or a 0. A text
gets the language whose codeword loses least against all these answers, each
bit weighted by how well it separates; a close runner-up marks it as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts of each language to learn from, about.
TEXTS_PER_LANGUAGE = 3000
BUCKETS = 1 << 16
ORDERS = (1, 2, 3, 4)
#: A score below it marks a text as ambiguous.
SURE = 0.75
#: Bytes whose n-grams are taken at once.
STEP = 1 << 20
NO_LANGUAGE = "und"

_LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def has_letter(text: str | None) -> bool:
    return bool(text) and _LETTER.search(text) is not None


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the byte n-grams of ``text`` in lower case, some at a time."""
    data = _LOWER[np.frombuffer(text.encode(), np.uint8)].astype(np.uint32)
    for at in range(0, len(data), STEP):
        part = data[at : at + STEP]
        gram, found = part, []
        for n in ORDERS:
            if n > 1:
                gram = gram[:-1] << np.uint32(8) | part[n - 1 :]
            if len(gram):
                found.append((gram + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(16))
        yield np.concatenate(found)


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``n`` languages; any two differ in about half of the bits.

    Up to 7 languages use every way to part them in two. More use random
    partings with a fixed seed, of which the number grows with the logarithm.
    """
    if n <= 7:
        bits = [[1] + [1 if s >> i & 1 else -1 for i in range(n - 1)] for s in range(2 ** (n - 1) - 1)]
        return np.array(bits or [[1]], np.float32).T.reshape(n, -1)
    rng = np.random.default_rng(7)
    partings = rng.choice([-1, 1], (4000, n, int(15 * np.log2(n))))
    gaps = [min((c[i] != c[j]).sum() for i in range(n) for j in range(i)) if np.abs(c.sum(0)).max() < n else 0 for c in partings[: max(20, 4000 // n**2)]]
    return partings[int(np.argmax(gaps))].astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits: evidence for a 1
    trust: np.ndarray  # per bit

    @classmethod
    def fit(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        """Learn from the n-gram counts of each language."""
        languages = sorted(counts)
        shares = np.array([(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in languages])
        codes = codewords(len(languages))
        ones, zeros = codes > 0, codes < 0
        p1 = ones.T @ shares / ones.sum(0)[:, None]
        p0 = zeros.T @ shares / np.maximum(1, zeros.sum(0))[:, None] if len(languages) > 1 else p1
        weights = np.log(p1 / p0)
        trust = ((p1 - p0) * weights).sum(1)
        return cls(languages, codes, np.ascontiguousarray(weights.T, np.float32), trust / max(trust.max(), 1e-9))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, 0 to 1; ``und`` with 0 where no letter is."""
        if not self.languages or not has_letter(text):
            return NO_LANGUAGE, 0.0
        # n-grams overlap, so their evidence counts once per position, not once per order.
        votes = sum(self.weights[grams].sum(0, dtype=np.float64) for grams in ngrams(text)) / len(ORDERS)
        losses = np.logaddexp(0, -self.codes * votes) @ self.trust / max(1, self.trust.sum())
        likely = np.exp(losses.min() - losses)
        best = int(losses.argmin())
        return self.languages[best], float(likely[best] / likely.sum())


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``), from about ``texts_per_language`` rows of each language.

    The rows are chosen by a hash of their id, the same ones on each run. Rows
    without text or language teach nothing. Workers sum up the n-gram counts;
    the driver receives one count table per language and task.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS, 1)), np.zeros(1))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                into = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for grams in ngrams(text.as_py()):
                    into += np.bincount(grams, minlength=BUCKETS)
        for lang, found in counts.items():
            yield pa.record_batch({"lang": [lang], "counts": pa.array([found.tobytes()], pa.binary())})

    totals: dict[str, np.ndarray] = {lang: np.zeros(BUCKETS, np.int64) for lang in sizes}
    for row in chosen.select("text", "lang").coalesce(16).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        totals[row["lang"]] += np.frombuffer(row["counts"], np.int64)
    return LanguageModel.fit(totals)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``, from its whole text alone."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch({
                "doc_id": batch.column(0), "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64()),
                "ambiguous": pa.array([x[0] != NO_LANGUAGE and x[1] < SURE for x in found], pa.bool_()),
            })

    doc_id = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {doc_id}, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text has a language; those without any letter go. Columns stay as they are."""
    names = docs.columns

    @F.arrow_udf("string")
    def language(texts: pa.Array) -> pa.Array:
        return pa.array([model.predict(t.as_py())[0] for t in texts], pa.string())

    return docs.where(language("text") != NO_LANGUAGE).select(*names)
