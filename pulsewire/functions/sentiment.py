"""Lexicon-based polarity scoring.

A lexicon row is a ``word`` with a ``kind``: ``word`` rows carry a polarity
``score`` in hundredths (-100..100), ``intensifier`` rows an ``intensity`` in
percent, ``negator`` rows mark negation. A token matches only an identical
word, so capitalised, padded or empty entries never match.

For each scored token ``v = score * intensity`` of the token right before it
(100 when that is no intensifier), clamped to [-10000, 10000], then times -5 if
a negator comes right before the token or right before its intensifier, else
times 10. With ``S`` the sum over the ``n`` scored tokens the polarity is
``sign(S) * floor((2|S| + 1000 n) / (2000 n)) / 100``: the mean rounded half
away from zero to two places, computed in integers so every engine agrees.
Tokens but no scored token give 0.0; no tokens or NULL give NULL.

The scorer is an Arrow UDF: each batch of token arrays is flattened once, looked
up in a hash table of lexicon words (``pyarrow.compute.index_in``) and reduced
per row with NumPy, so there is no per-row Python and no shuffle. The lexicon is
a small dimension table; its size is checked before it is shipped to tasks.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewire.udfs import ship_by_value

ship_by_value(sys.modules[__name__])

#: Rows of a lexicon that are brought together and shipped to every task, at most.
LARGEST_LEXICON = 200_000
NO_INTENSITY = 100
CLAMP = 10_000
NEGATED = -5
PLAIN = 10


@dataclass(frozen=True)
class Lexicon:
    """Lexicon arrays: one entry per distinct word."""

    words: list[str]
    scores: list[int | None]       # word polarity in hundredths, None if not a scored word
    intensities: list[int | None]  # intensifier percent, None if not an intensifier
    negators: list[bool]

    @property
    def size(self) -> int:
        return len(self.words)


def lexicon_rows(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows that can match a token, one per word (kind decides the role)."""
    return lexicon.select(
        "word",
        F.when((F.col("kind") == "word"), F.col("score")).alias("score"),
        F.when(F.col("kind") == "intensifier", F.col("intensity")).alias("intensity"),
        (F.col("kind") == "negator").alias("negator"),
    ).where(F.col("word").isNotNull() & (F.col("word") != ""))


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Bring the lexicon to the driver for shipping to tasks.

    A lexicon is a word list of fixed size, about a thousand rows, that does not grow with the posts.
    One of more than ``LARGEST_LEXICON`` rows is refused.
    """
    rows = lexicon_rows(lexicon).limit(LARGEST_LEXICON + 1).collect()
    if len(rows) > LARGEST_LEXICON:
        raise ValueError(f"the lexicon has more than {LARGEST_LEXICON} rows; is it a word list?")
    merged: dict[str, list] = {}
    for r in rows:
        m = merged.setdefault(r["word"], [None, None, False])
        if r["score"] is not None:
            m[0] = int(r["score"])
        if r["intensity"] is not None:
            m[1] = int(r["intensity"])
        m[2] = m[2] or bool(r["negator"])
    words = sorted(merged)
    return Lexicon(
        words=words,
        scores=[merged[w][0] for w in words],
        intensities=[merged[w][1] for w in words],
        negators=[merged[w][2] for w in words],
    )


def _score_batch(tokens: pa.Array, words: pa.Array, score: np.ndarray, has_score: np.ndarray,
                 intensity: np.ndarray, is_int: np.ndarray, is_neg: np.ndarray) -> pa.Array:
    if isinstance(tokens, pa.ChunkedArray):
        tokens = tokens.combine_chunks()
    n_rows = len(tokens)
    flat = tokens.flatten()
    parent = pc.list_parent_indices(tokens).to_numpy(zero_copy_only=False)
    idx = pc.index_in(flat, value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)
    known = idx >= 0
    safe = np.where(known, idx, 0)
    tok_scored = known & has_score[safe]
    tok_int = known & is_int[safe]
    tok_neg = known & is_neg[safe]
    tok_intensity = np.where(tok_int, intensity[safe], NO_INTENSITY)

    m = len(flat)
    same1 = np.zeros(m, dtype=bool)
    same2 = np.zeros(m, dtype=bool)
    if m > 1:
        same1[1:] = parent[1:] == parent[:-1]
    if m > 2:
        same2[2:] = parent[2:] == parent[:-2]
    prev_int = np.zeros(m, dtype=bool)
    prev_int[1:] = tok_int[:-1]
    prev_int &= same1
    prev_neg = np.zeros(m, dtype=bool)
    prev_neg[1:] = tok_neg[:-1]
    prev_neg &= same1
    prev2_neg = np.zeros(m, dtype=bool)
    prev2_neg[2:] = tok_neg[:-2]
    prev2_neg &= same2
    mult = np.full(m, NO_INTENSITY, dtype=np.int64)
    mult[1:] = tok_intensity[:-1]
    mult = np.where(prev_int, mult, NO_INTENSITY)

    v = np.clip(np.where(tok_scored, score[safe], 0).astype(np.int64) * mult, -CLAMP, CLAMP)
    negated = prev_neg | (prev_int & prev2_neg)
    v = v * np.where(negated, NEGATED, PLAIN)

    s = np.bincount(parent[tok_scored], weights=v[tok_scored], minlength=n_rows).astype(np.int64)
    n = np.bincount(parent[tok_scored], minlength=n_rows).astype(np.int64)
    lengths = pc.list_value_length(tokens).fill_null(0).to_numpy(zero_copy_only=False)
    valid = tokens.is_valid().to_numpy(zero_copy_only=False) & (lengths > 0)
    den = np.maximum(n, 1) * 2000
    k = (2 * np.abs(s) + 1000 * n) // den
    pol = np.where(n > 0, np.sign(s) * k / 100.0, 0.0)
    return pa.array(pol, type=pa.float64(), mask=~valid)


def _lexicon_arrays(lex: Lexicon):
    words = pa.array(lex.words or [""], type=pa.string())
    has_score = np.array([s is not None for s in lex.scores] or [False], dtype=bool)
    score = np.array([s if s is not None else 0 for s in lex.scores] or [0], dtype=np.int64)
    intensity = np.array([i if i is not None else NO_INTENSITY for i in lex.intensities] or [0], dtype=np.int64)
    is_int = np.array([i is not None for i in lex.intensities] or [False], dtype=bool)
    is_neg = np.array(lex.negators or [False], dtype=bool)
    return words, score, has_score, intensity, is_int, is_neg


def token_scorer(lex: Lexicon):
    """An Arrow UDF ``array<string> -> double`` scoring token arrays with ``lex``."""
    words, score, has_score, intensity, is_int, is_neg = _lexicon_arrays(lex)

    @F.arrow_udf(T.DoubleType())
    def score_tokens(tokens: pa.Array) -> pa.Array:
        return _score_batch(tokens, words, score, has_score, intensity, is_int, is_neg)

    # Marked non-deterministic only so that filters on the score are not pushed
    # below it, which would run the scorer twice; the score itself is a pure function.
    return score_tokens.asNondeterministic()


def polarity_scorer(spark: SparkSession, lexicon: DataFrame):
    """Load the lexicon once and return the token-array scorer."""
    return token_scorer(load_lexicon(lexicon))


def sentence_scorer(lex: Lexicon):
    """An Arrow UDF ``array<array<string>> -> array<double>``: one polarity per token array."""
    words, score, has_score, intensity, is_int, is_neg = _lexicon_arrays(lex)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def score_sentences(nested: pa.Array) -> pa.Array:
        if isinstance(nested, pa.ChunkedArray):
            nested = nested.combine_chunks()
        inner = nested.flatten()
        scores = _score_batch(inner, words, score, has_score, intensity, is_int, is_neg)
        lengths = pc.list_value_length(nested).fill_null(0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), scores, mask=nested.is_null())

    return score_sentences.asNondeterministic()


def add_polarity(df: DataFrame, lexicon: DataFrame, tokens: Column, name: str = "polarity") -> DataFrame:
    """Add ``name``: the polarity of the token arrays ``tokens``."""
    return df.withColumn(name, token_scorer(load_lexicon(lexicon))(tokens))
