"""The manifest against a plain recursive tree, on small rows made up for the test, odd ones included."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from pulsewire.llm import manifest

SCHEMA = "doc_id long, lang string, text string, path string, place int"


def h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of digests, and each leaf's siblings before and after it, level by level."""
    paths = [[] for _ in leaves]
    at = list(range(len(leaves)))
    nodes = leaves
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            start = place - place % fanout
            paths[leaf].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + fanout])))
        nodes = [h(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], paths


def plain_manifest(rows: list[tuple], fanout: int) -> dict:
    def field(v) -> str:
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    leaves = [(lang, doc_id, h(field(doc_id), field(lang), field(text))) for doc_id, lang, text, *_ in rows]
    groups = sorted({lang for lang, *_ in leaves}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in groups:
        own = sorted(((i is not None, i or 0, leaf) for lang, i, leaf in leaves if lang == g))
        trees[g] = own, *plain_tree([leaf for *_, leaf in own], fanout)
    root, tops = plain_tree([trees[g][1] for g in groups], fanout)
    return {
        "root": root,
        "rows": sorted(
            (leaf, trees[g][1], h(*[side for step in path + top for side in step]))
            for g, top in zip(groups, tops) for (*_, leaf), path in zip(trees[g][0], trees[g][2])
        ),
    }


@pytest.fixture(scope="module")
def rows():
    many = [(i * 3 % 41, "en", f"text {i}", "p", i) for i in range(41)]
    return many + [(50, "de", "ä" * 5000, "p", 1), (51, None, None, None, None), (52, "", "", "p", 1), (53, None, "x", "p", 1),
                   (54, "fr", "a", "p", 1), (55, "fr", "b", "p", 1), (56, "fr", "c", "p", 1), (56, "fr", "c", "p", 1), (None, "fr", "d", "p", 1)]


def build(spark, rows, fanout):
    leaf = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", leaf)
    return manifest.build_manifest(df, group="lang", order="doc_id", leaf="leaf", fanout=fanout)


@pytest.mark.parametrize("fanout", [2, 3])
def test_digests_and_proofs_equal_a_plain_tree(spark, rows, fanout):
    built = build(spark, rows, fanout)
    found = built.select("row.leaf", "subroot", manifest.proof_digest(F.col("path")).alias("proof"), "root",
                         manifest.fold(F.col("row.leaf"), F.col("path")).alias("folded"), "row.place").collect()
    plain = plain_manifest(rows, fanout)
    assert {r.root for r in found} == {r.folded for r in found} == {plain["root"]}
    # Which of two equal leaves stands first is open, but the pair has the same proofs either way.
    assert sorted((r.leaf, r.subroot, r.proof) for r in found) == plain["rows"]
    assert sorted(str(r.place) for r in found) == sorted(str(r[-1]) for r in rows)


def test_a_changed_row_does_not_fold_to_the_root(spark, rows):
    built = build(spark, rows, 2)
    wrong = manifest.fold(manifest.digest(F.concat("row.leaf", F.lit("!"))), F.col("path"))
    assert built.where(wrong == F.col("root")).count() == 0


def test_one_row_and_no_rows(spark):
    one = build(spark, [(1, None, "a", "p", 1)], 2).first()
    assert one.row.leaf == one.subroot == one.root and one.path == []
    assert build(spark, [], 2).collect() == []
