"""Vector codes against the plain definition, on small vectors made up for the test, odd ones included."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pulsewire.llm import vector_codes

SCHEMA = "vec_id long, vector array<float>, label int, code int"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    length = len(rows[0][1]) // parts
    cut = [[[math.floor(scale * float(np.float32(x))) for x in v[p * length:(p + 1) * length]] for p in range(parts)] for _, v, *_ in rows]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]

    def assign(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p in range(parts):
            own = [[] for _ in books[p]]
            for row in cut:
                own[assign(row[p], books[p])[0]].append(row[p])
            books[p] = [[sum(c) // len(rows_) for c in zip(*rows_)] if rows_ else entry for rows_, entry in zip(own, books[p])]
    found = {}
    for (vec_id, *_), row in zip(rows, cut):
        pairs = [assign(row[p], books[p]) for p in range(parts)]
        found[vec_id] = "".join(f"{i:02x}" for i, _ in pairs), sum(d for _, d in pairs)
    return found, books


@pytest.mark.parametrize("size", [1.0, 1e-4, 1e12])
def test_codes_equal_the_plain_definition(spark, size):
    rng = random.Random(3)
    good = [(i, [rng.gauss(0, size) for _ in range(8)], i % 3 or None, 1) for i in range(300)]
    good[7] = (7, good[2][1], 1, 1)  # a copy: equal entries in the codebook
    good[20] = (20, [0.0] * 8, 1, 1)
    bad = [(500, None, 1, 1), (501, [1.0] * 7 + [None], 1, 1), (502, [float("nan")] * 8, 1, 1), (503, [float("-inf")] + [0.0] * 7, 1, 1),
           (None, [1.0] * 8, 1, 1), (504, [1.0] * 4, 1, 1), (505, [], 1, 1), (-1, [1.0] * 7, 1, 1)]
    codes, books = vector_codes.encode_vectors(
        spark.createDataFrame(good[::-1] + bad, SCHEMA).repartition(4), parts=4, entries=16, rounds=3, scale=4096)
    want, want_books = plain_codes(good, 4, 16, 3, 4096)
    assert books == want_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {
        i: (code, error if error < 2**63 else None) for i, (code, error) in want.items()}
    sums = {}
    for i, (_, error) in want.items():
        sums[good[i][2]] = sums.get(good[i][2], 0) + error
    if size == 1.0:
        assert {r.label: r.label_error for r in vector_codes.with_label_error(codes).collect()} == sums


def test_boxes_rule_entries_out_and_are_remembered():
    rng = np.random.default_rng(1)
    book = vector_codes.Codebook(rng.integers(-1000, 1000, (16, 2)).tolist())
    parts = rng.integers(-1000, 1000, (5000, 2))
    book.nearest(parts)
    seen = len(book.boxes)
    assert 0 < seen <= 100 and np.mean(list(book.boxes.values())) < 0.4
    book.nearest(parts)
    assert len(book.boxes) == seen


def test_fewer_vectors_than_entries_and_none(spark):
    codes, books = vector_codes.encode_vectors(spark.createDataFrame([(2, [1.0, 2.0], 1, 1), (2, [1.0, 2.0], 1, 1)], SCHEMA), parts=2)
    assert [(r.code, r.error) for r in codes.collect()] == [("0000", 0)] * 2 and books == [[[4096], [4096]], [[8192], [8192]]]
    codes, books = vector_codes.encode_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_error(codes).collect() == [] and books == []
