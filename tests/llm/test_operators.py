"""Each operator against a brute-force version on small rows made up for the test, odd ones included."""

from __future__ import annotations

import os
import random
import tempfile
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewire.llm import (
    byte_bpe, decontamination, html_text, language_id, line_dedup, lm_scoring, near_dedup, similar_sets, substring_dedup,
    token_shards, topk_search,
)
from pulsewire.llm.components import connected_components, stored

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, component string, n int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, a null id, null, empty, blank and long texts."""
    base = words(1, 80)
    near = base.split()
    near[40] = "changed"
    rows = [(1, base), (2, base), (3, " ".join(near)), (4, words(2, 60)), (4, words(2, 60)), (5, None), (6, ""), (7, " \n\t "),
            (8, "one two"), (9, "One  two"), (None, base), (10, words(3, 3000)), (11, words(4, 30) + " " + base[:90])]
    return spark.createDataFrame([(i, t, "xx", "c", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_pieces_and_ids_are_those_of_the_library():
    import tiktoken

    encoder = byte_bpe.encoder_of(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(5)
    parts = ["'", "s", "ll", "re", " ", "  ", "\n", "\t", "a", "B", "é", "1", "²", "!", "…", "😀", "字", "́", "\x1c", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000)] + ["ab" * 2000, "a" * 999 + "'ll"]
    assert [np.frombuffer(x, "<i4").tolist() for x in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_bpe_round_trip(docs, nothing):
    ids = byte_bpe.encode_text(F.col("text"), RANKS)
    rows = docs.select("text", ids.alias("ids")).withColumn("back", byte_bpe.decode_ids(F.col("ids"), RANKS)).withColumn("ends", byte_bpe.token_spans(F.col("ids"), RANKS)).collect()
    assert all(bytes(r.back).decode() == (r.text or "") and (not r.ends or r.ends[-1] == len(r.back)) for r in rows)
    assert nothing.select(ids).collect() == []


def test_token_shards_answer_like_the_plain_ids(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    ids = np.random.default_rng(1).integers(0, 900, 3000).astype("<u4")
    matrix = token_shards.WaveletMatrix.of(ids)
    assert (matrix.to_ids() == ids).all() and matrix.access(1234) == ids[1234]
    places = np.flatnonzero(ids == ids[7])
    assert [matrix.select(int(ids[7]), k) for k in range(matrix.rank(int(ids[7])))] == places.tolist()
    assert matrix.rank(5000) == 0

    shards = token_shards.write_shards(docs, WORDS, str(tmp_path / "shards"))
    library, start = Tokenizer.from_file(WORDS), 0
    stored = {(r.start, r.n_tokens): bytes(r.ids) for r in token_shards.read_documents(shards).collect()}
    for r in docs.orderBy("doc_id", "text").collect():
        want = np.array(library.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert stored[start, len(want) // 4] == want
        start += len(want) // 4
    assert token_shards.find_token(shards, 1).count() == docs.count() == sum(r.n for r in token_shards.count_token(shards, 1).collect())
    assert token_shards.read_documents(token_shards.write_shards(nothing, WORDS, str(tmp_path / "none"))).count() == 0


def test_languages_are_learned_and_texts_without_letters_have_none(spark, nothing):
    rng = random.Random(2)
    alphabets = {"aa": "abcde", "bb": "klmno", "cc": "tuvwx"}
    rows = [(i, " ".join("".join(rng.choices(letters, k=4)) for _ in range(20)), lang) for i, (lang, letters) in enumerate(list(alphabets.items()) * 30)]
    labelled = spark.createDataFrame(rows + [(900, None, "aa"), (901, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.train(labelled.where("doc_id % 3 != 2 or doc_id > 45"))
    found = language_id.identify(labelled, model).join(labelled, "doc_id").where("lang is not null and text is not null")
    assert found.where("lang_pred != lang").count() == 0
    assert model.predict("12 !?") == model.predict(None) == ("und", 0.0)
    assert language_id.keep_identified(labelled, model).count() == len(rows) + 1
    assert language_id.train(nothing).predict("text") == ("und", 0.0)
    codes = language_id.codewords(20)
    assert min((codes[i] != codes[j]).sum() for i in range(20) for j in range(i)) >= 10


def test_near_duplicates_form_groups(docs, nothing):
    found = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found[2, 76] == (1, False) and found[3, 76] == (1, False) and found[1, 76] == (1, True)
    assert found[9, 1] == (8, False) and found[5, 0] == (5, True) and found[7, 0] == (7, True)
    assert found[None, 76] == (None, True) and {k[0]: v for k, v in found.items()}[11] == (11, True)
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(spark.createDataFrame([(900, 300)], "a long, b long"))).collect()
    assert {r.component for r in found if r.id <= 200} == {1} and {r.component for r in found if r.id >= 300} == {300}


def test_repeated_bytes_go_from_later_documents(docs, nothing):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    first: dict[bytes, int] = {}
    for doc_id, data in rows:
        for i in range(len(data) - 49 if doc_id is not None else 0):
            first[data[i : i + 50]] = min(doc_id, first.get(data[i : i + 50], doc_id))
    want = []
    for doc_id, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49 if doc_id is not None else 0):
            if first[data[i : i + 50]] < doc_id:
                gone[i : i + 50] = True
        want.append((doc_id, int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    got = [(r.doc_id, r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs, parts=3).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert substring_dedup.remove_repeats(nothing, parts=3).count() == 0


def test_lines_that_repeat_nearly_stay_once(spark, nothing):
    line = words(6, 40)
    rows = [(1, f"{line}\nonly here {words(7, 9)}"), (2, f"  {line.upper()} \n\nown {words(8, 9)}"), (3, line.replace(line.split()[9], "zz")),
            (4, None), (5, ""), (None, line)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    found = {(r.doc_id, r.line_no): r.kept for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(1, 0): True, (2, 0): False, (3, 0): False}
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert set(left) == {1, 2, 4, 5, None} and left[2] == rows[1][1].split("\n", 1)[1] and left[1] == rows[0][1]
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_short_lines_with_one_edit_are_near_copies(spark):
    # Made up for the test: lines of 5 to 20 words, each with one letter changed, dropped and doubled in the middle.
    rows = []
    for n in (5, 7, 10, 15, 20):
        line = " ".join(random.Random(n).sample("people often forget their winter coats because spring mornings look warmer than evenings after heavy rain falls over northern coastal towns".split(), n))
        at = next(i for i in range(len(line) // 2, len(line)) if line[i] != " ")
        rows += [line, line[:at] + "x" + line[at + 1 :], line[:at] + line[at + 1 :], line[:at] + line[at] + line[at:], words(n, n)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.kept for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {i: i % 5 == 0 for i in range(len(rows)) if i % 5 != 4}


def test_only_lines_that_share_a_bucket_are_compared(spark):
    # Made up for the test: line 1 resembles line 2 and occurs twice, the others are alone.
    line = words(6, 40)
    rows = [(1, line), (1, line), (2, line + "s"), *((i, words(i, 12)) for i in range(3, 60))]
    found = line_dedup.shared_buckets(spark.createDataFrame(rows, "id long, line string").repartition(3)).collect()
    assert sorted(r.id for r in found) == [1, 2] and len({r.bucket for r in found}) == 1


def test_templated_lines_find_their_near_copy(spark):
    # Made up for the test: all lines share their longest words, but only every two are similar.
    template = " ".join(f"{c * 12}" for c in "abcdefghijkl")
    lines = [f"{template} {words(100 + i, 80)}" for i in range(12)]
    docs = spark.createDataFrame([(2 * i + k, line + " z" * k) for i, line in enumerate(lines) for k in (0, 1)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in line_dedup.repeated_lines(docs).collect()} == {i: i % 2 == 0 for i in range(24)}


def test_similar_members_are_linked_whichever_leads_their_bucket(spark):
    # 40 sets share all three buckets; only those of ids 2k and 2k + 1 are similar.
    rows = [(i, 10, [100 * (i // 2) + k for k in range(9)] + [-i]) for i in range(40)]
    sets = spark.createDataFrame(rows, "id long, n int, hashes array<int>")
    members = sets.select("id", "n", F.explode(F.array(*map(F.lit, range(3)))).alias("bucket"))
    links = similar_sets.find_links(members, sets).distinct().collect()
    assert sorted((r.a, r.b) for r in links) == [(i, i + 1) for i in range(0, 40, 2)]


def test_large_bucket_of_unlike_members_costs_few_comparisons(spark, monkeypatch):
    # 200 sets share 60 of 75 members, which is less than similar; the last two share 74.
    def members_of(i):
        found = [*range(60), *(1000 * min(i, 198) + k for k in range(100, 114)), -i - 1]
        return [random.Random(x if x >= 0 else str(x)).getrandbits(62) for x in found]

    sets = spark.createDataFrame([(i, 75, members_of(i)) for i in range(200)], "id long, n int, hashes array<long>")
    looked_up, stored = [], similar_sets.stored

    def counted(df, name):
        table = stored(df, name)
        looked_up.append(table.count() if name == "likely-pairs" else 0)
        return table

    monkeypatch.setattr(similar_sets, "stored", counted)
    links = similar_sets.find_links(sets.select("id", "n", F.lit(1).alias("bucket")), sets).distinct().collect()
    assert [(r.a, r.b) for r in links] == [(198, 199)]
    assert sum(looked_up) < 2 * 200


def test_large_unlike_sets_are_told_apart_without_a_look_at_them(spark, monkeypatch):
    # 60 sets share 1,200 of 2,000 members, which is less than similar; the last two share 1,900.
    def members_of(i):
        found = [*range(1200), *(10_000 * min(i + 1, 59) + k for k in range(700)), *(10_000 * (i + 100) + k for k in range(100))]
        return [random.Random(x).getrandbits(62) for x in found]

    sets = spark.createDataFrame([(i, 2000, members_of(i)) for i in range(60)], "id long, n int, hashes array<long>")
    looked_up, stored = [], similar_sets.stored

    def counted(df, name):
        table = stored(df, name)
        looked_up.append(table.count() if name == "likely-pairs" else 0)
        return table

    monkeypatch.setattr(similar_sets, "stored", counted)
    monkeypatch.setattr(similar_sets, "PART_ROWS", 50)
    members = sets.select("id", "n", F.explode(F.array(F.lit(1), F.lit(2))).alias("bucket"))
    links = similar_sets.find_links(members, sets).distinct().collect()
    assert [(r.a, r.b) for r in links] == [(58, 59)]
    assert sum(looked_up) < 2 * 60


def test_questions_are_found_with_other_values(spark, nothing):
    ask = "If a train drives {} km in {} hours from {} to Rome then how fast does {} think it goes per hour"
    items = spark.createDataFrame([(1, ask.format(120, 3, "Paris", "Anna")), (2, "too short"), (None, None)], "item_id long, text string")
    texts = [(1, "Well. " + ask.format(120, 3, "Paris", "Anna")), (2, ask.format(480, 7, "Madrid", "Peter")),
             (3, "A train takes 3 hours from Paris to Rome and nobody knows how fast it goes"), (4, None), (5, ""), (None, ask)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.find_benchmark(docs, items).collect()}
    assert found == {(1, 1): True, (2, 1): False}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {3, 4, 5, None}
    assert decontamination.find_benchmark(nothing, items).count() == 0


def test_questions_of_few_literal_words_are_found_word_for_word(spark):
    # Made up for the test.
    items = spark.createDataFrame([(1, "What comes next: 2, 4, 8, 16, 32, 64"), (2, "Who wrote Faust?"), (3, "")], "item_id long, text string")
    texts = [(1, "A riddle. What comes next: 2, 4, 8, 16, 32, 64? Nobody knew."), (2, "What comes next: 3, 5, 7, 11, 13, 17"),
             (3, "Then they asked Who wrote Faust and left"), (4, "Who wrote Hamlet?"), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.verbatim for r in decontamination.find_benchmark(docs, items).collect()}
    assert found == {(1, 1): True, (3, 2): True}


def test_model_beats_single_words_and_counts_are_exact(docs, nothing):
    got = {(r.doc_id, r.n_tokens): r for r in lm_scoring.score_texts(docs, docs.where("doc_id != 11")).collect()}
    texts = [(r.text or "").lower().split() for r in docs.where("doc_id != 11").collect()]
    train = [w for t in texts for w in [*t, ""]]
    assert {r.train_tokens for r in got.values()} == {len(train)}
    base = np.log10(train.count("") + 1) - np.log10(len(train) + len(set(train)) + 1)
    assert got[5, 1].base_score == pytest.approx(base) and got[5, 1].n_known == 1
    assert all(r.score < 0 for r in got.values())
    assert lm_scoring.score_texts(nothing, nothing).count() == 0


def test_model_learns_from_every_training_text(spark):
    # Made up for the test: more texts than a few thousand, of two kinds.
    texts = spark.range(9000).select(F.when(F.col("id") % 100 == 0, "a b a b").otherwise("b a c").alias("text"))
    known = lm_scoring.vocabulary(lm_scoring.word_counts(texts, 4))
    assert known.class_tokens.sum() == known.total == 90 * 5 + 8910 * 4
    runs = lm_scoring.class_runs(texts, known, parts=5).collect()
    counts = sorted(n for r in runs for n in np.frombuffer(r["counts"]))
    assert counts == [90] * 5 + [8910] * 4


def test_main_text_leaves_out_what_surrounds_it():
    page = (  # made up for the test
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
        "<article><h1>Head &amp; tail</h1><p><b>First,\n part.</b><br><p>Second &lt;b&gt; part.<script>x('</p>')</script><form>Name</form>"
        "<div class=\"comments\"><p>Nice one!</p></div><p>Third.</article><aside>More</aside><footer>&copy; me</footer>")
    assert html_text.main_text(page) == "Head & tail\nFirst, part.\nSecond <b> part.\nThird."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""


def test_lists_tables_and_quotes_stay_on_pages_without_an_article_element():
    # Made up for the test.
    prose = [f"Part {i} " + "of the text, " * 4 + "which goes on " * 17 for i in range(5)]
    items = [f"Item {i} of a list in the middle of it." for i in range(5)]
    page = (
        "<body><div><ul><li><a href='/'>Home</a><li><a href='/b'>News</a></ul></div><div id='x'><section>" + "".join(f"<p>{p}</p>" for p in prose)
        + "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul><table><tr><td>Cell.</td></tr></table><blockquote><p>Quote.</p></blockquote></section></div>")
    assert html_text.main_text(page).split("\n") == [*(p.strip() for p in prose), *items, "Cell.", "Quote."]


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=4).round(1).tolist() for i in range(120)}
    rows = [*vectors.items(), (200, None), (201, [1.0, None, 1.0, 1.0]), (202, [float("nan")] * 4), (203, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", topk_search.whole_components(F.col("embedding")).alias("vector"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk_search.nearest_vectors(df.where("vec_id % 20 = 0"), df, 3, groups=2).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    for q in range(0, 120, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:3]
        assert [got[q, k] for k in (1, 2, 3)] == [(i, -s) for s, i in best]
    assert len(got) == 18
