"""Patterns against the plain regular expressions, and the tagger against numbers it never saw. All values are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewire.llm import personal_data as P
from pulsewire.llm.span_tagger import SpanTagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    found = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text)
             if k == "email" or P.is_plausible(k, m.group())]
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def invented(seed: int, n: int) -> list[tuple[str, list]]:
    """Sentences around one invented value each, in the usual notations."""
    rng = random.Random(seed)

    def card() -> str:
        digits = "".join(rng.choices("0123456789", k=15))
        return next(digits + d for d in "0123456789" if P.has_valid_checksum(digits + d))

    def number(k: int) -> str:
        return "".join(rng.choices("0123456789", k=k))

    def words(k: int) -> str:
        return "".join(" " + "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(k))

    out = []
    for _ in range(n):
        value = rng.choice([
            lambda: f"{words(1)[1:]}.{number(2)}@mail{number(1)}.example.com", lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
            card, lambda: f"+1 ({rng.randint(200, 999)}) 555-{number(4)}",
        ])()
        text = words(rng.randint(1, 12))[1:] + " " + value + words(rng.randint(1, 12))
        out.append((text, P.pattern_spans(text)))
    return out


@pytest.fixture(scope="module")
def tagger():
    return P.train_tagger(invented(1, 1500))


def test_patterns_equal_the_plain_expressions():
    rng = random.Random(2)
    parts = ["1", "23", "255", "4539578763621486", ".", "-", " ", "+", "@", "a", "b.c", "x@y.de", "(", ")", "é", "\n", "1.2.3.4", "+49 30 1234567"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(20000)]
    texts += ["a@b.c@d.e.f", "@b.c", "a@@b.c", "1.2.3.4.5.6.7.8", "256.1.1.1.1", "+1 555 123 4567 ", "4539 5787-6362 1486", "٤٥٣٩"]
    assert [P.pattern_spans(t) for t in texts] == [plain_spans(t) for t in texts]


def test_long_runs_take_linear_time():
    for text in ("7" * 10**6, "a." * 10**6, "1." * 10**6, "+1" * 10**6, "a@" * 10**6):
        P.pattern_spans(text)


def test_gradient_equals_differences():
    tagger = SpanTagger(2, hidden=3, seed=4)
    tagger.weights = {name: w.astype(np.float64) for name, w in tagger.weights.items()}
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 128, (4, 7)).astype(np.uint8)
    labels = np.array([[0, 1, 2, 2, 0, 3, 4], [0] * 7, [1, 1, 2, 3, 4, 4, 0], [3, 4, 4, 4, 4, 4, 4]], np.uint8)
    _, grad = tagger.gradient(codes, labels)
    for name, w in tagger.weights.items():
        for at in {tuple(rng.integers(0, s) for s in w.shape) for _ in range(12)} | {tuple(np.argwhere(np.abs(grad[name]) > 1e-3)[0])}:
            kept = w[at]
            w[at] = kept + 1e-5
            more, _ = tagger.gradient(codes, labels)
            w[at] = kept - 1e-5
            less, _ = tagger.gradient(codes, labels)
            w[at] = kept
            assert abs((more - less) / 2e-5 - grad[name][at]) < 1e-5, name


def test_tagger_finds_other_notations_and_leaves_other_numbers(tagger):
    rng = random.Random(9)
    finder = P.Finder(tagger)
    anew = [P.rewrite(*p, rng) for p in invented(8, 400)]
    hits = total = 0
    for (_, spans), (known, added) in zip(anew, finder.find([text for text, _ in anew])):
        total += len(spans)
        hits += len(set(spans) & set(known + added))
    only_patterns = sum(len(set(spans) & set(P.pattern_spans(text))) for text, spans in anew)
    assert hits >= 0.85 * total and only_patterns < 0.5 * total
    clean = ["order 4711 of 2024-05-01 cost 1,299.00 EUR", "version 1.2.3 at 10:45, 50% off", "call me @noon", "pages 12-19", "π = 3.14159"]
    assert finder.find(clean) == [([], [])] * len(clean)


def test_windows_are_reconciled(tagger):
    finder = P.Finder(tagger)
    value = "(504) 555-2652"
    for before in range(60, 200, 7):
        text = "ab cd " * (before // 6) + value + " efg hij" * 30
        start = text.index(value)
        assert finder.find([text])[0][1] == [("phone", start, start + len(value))]
    spans = [(2.0, ("ip", 0, 5)), (3.0, ("card", 3, 9)), (2.0, ("ip", 9, 12)), (2.0, ("ip", 9, 12)), (-1.0, ("phone", 20, 30))]
    assert P.best_apart(spans) == [("card", 3, 9), ("ip", 9, 12)]


def test_odd_rows(spark, tagger):
    rows = [(1, None, 1), (2, "", 1), (3, "write to a.b@c.example now", 1), (3, "write to a.b@c.example now", 1), (4, "x" * 10**5 + " 10.0.0.1", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, known int")
    found = df.withColumn("found", P.find_personal_data(F.col("text"), tagger)).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.found.known] for r in found] == [[], [], [("email", 9, 22)], [("email", 9, 22)], [("ip", 100001, 100009)]]
    assert df.where("false").select(P.find_personal_data(F.col("text"), tagger)).collect() == []
    assert P.labelled_passages(df, "text").count() == 3
    silent = P.learn_from_texts(df.where("false"), "text")
    assert P.Finder(silent).find(["(504) 555-2652"]) == [([], [])]
