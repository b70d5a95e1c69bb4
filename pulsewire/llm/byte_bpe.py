"""Byte-level BPE: texts to token ids and back, without a regular expression.

Pre-tokenisation works on whole arrays. Each codepoint gets a class (letter,
number, white space, other) from a table; whether a piece starts at a codepoint
then depends only on its own class and those beside it, so shifted arrays find
all boundaries of many texts at once. They are the boundaries of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each piece is merged by the ranks of a ``.tiktoken`` file once per worker and
then looked up. A null text encodes as an empty one.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewire.llm.arrow_batches import runs_of_texts

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
#: Letters that make a piece of their own with the apostrophe before them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Pieces a worker remembers before it starts afresh; memory, not results, depends on it.
CACHED_PIECES = 400_000
#: Pieces of more bytes are merged with a heap, whose cost does not grow with the square of the length.
LONG_PIECE = 100


@lru_cache(maxsize=1)
def codepoint_classes() -> np.ndarray:
    """The class of every codepoint."""
    everything = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        for m in regex.finditer(pattern, everything):
            codes = np.frombuffer(m[0].encode("utf-32-le"), "<u4")
            classes[codes] = kind
    return classes


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` (several texts end to end) where a piece starts.

    ``text_starts`` are the positions where a non-empty text starts; no piece
    reaches over them.
    """
    n = len(codes)
    kind = codepoint_classes()[codes]
    before = np.empty(n, np.uint8)
    before[1:] = kind[:-1]
    before[text_starts] = EDGE
    after = np.empty(n, np.uint8)
    after[:-1] = kind[1:]
    after[-1] = EDGE
    after[text_starts[1:] - 1] = EDGE
    after_blank = np.zeros(n, bool)
    after_blank[1:] = codes[:-1] == 32
    after_blank[text_starts] = False

    starts = (kind != before) & ~after_blank
    white = kind == SPACE
    # The last white space before a word leaves its run: it joins the word, or stands alone.
    starts |= white & (before != SPACE)
    starts |= white & (before == SPACE) & (after != SPACE) & (after != EDGE)

    marks = np.flatnonzero((codes == 39) & starts & (after == LETTER))
    for letters in CONTRACTIONS:
        size = len(letters)
        at = marks[marks + size < n]
        fits = np.ones(len(at), bool)
        for k, letter in enumerate(letters, 1):
            fits &= (codes[at + k] == ord(letter)) & (before[at + k] != EDGE)
        at = at[fits]
        starts[at + 1] = False
        ends = at + size + 1
        starts[ends[ends < n]] = True
    return np.flatnonzero(starts)


class BytePairEncoder:
    """Merges pieces by the ranks of a file and remembers their ids."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pieces = _Pieces(self)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece: the pair of lowest rank merges first, the leftmost of equals."""
        ranks = self.ranks
        if (whole := ranks.get(piece)) is not None:
            return [whole]
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < 1 << 40:
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 40)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 40)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # of the part that starts here; 0 once it has merged into another
        begin = list(range(-1, n))  # start of the part that ends here
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle], begin[stop] = stop, 0, i
            if i and (r := ranks.get(piece[begin[i] : stop])) is not None:
                heapq.heappush(heap, (r, begin[i], stop))
            if stop < n and (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        out: list[bytes] = []
        for a, b in runs_of_texts(texts):
            run = [t or "" for t in texts[a:b]]
            joined = "".join(run)
            sizes = np.array([len(t) for t in run])
            ends = np.cumsum(sizes)
            if not joined:
                out += [b""] * len(run)
                continue
            codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
            starts = piece_starts(codes, (ends - sizes)[sizes > 0])
            cuts = starts.tolist()
            cuts.append(len(joined))
            if len(self.pieces) > CACHED_PIECES:
                self.pieces.clear()
            ids = list(map(self.pieces.__getitem__, [joined[i:j] for i, j in zip(cuts, cuts[1:])]))
            edges = np.searchsorted(starts, np.concatenate(([0], ends))).tolist()
            out += [b"".join(ids[i:j]) for i, j in zip(edges, edges[1:])]
        return out


class _Pieces(dict):
    """Ids of the pieces seen so far, merged on first use."""

    def __init__(self, encoder: BytePairEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = np.array(self.encoder.merge(piece.encode()), "<i4").tobytes()
        return ids


@lru_cache(maxsize=2)
def encoder_of(rank_file: str) -> BytePairEncoder:
    return BytePairEncoder(rank_file)


def encode_text(text: Column, rank_file: str) -> Column:
    """``array<int>``: the token ids of ``text``; empty for a null or empty text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder_of(rank_file).encode(texts.to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """``binary``: the bytes that the token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        token = encoder_of(rank_file).tokens.__getitem__
        return pa.array(
            (None if not x.is_valid else b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist())) for x in lists),
            pa.binary(),
        )

    return decode(ids)


def token_spans(ids: Column, rank_file: str) -> Column:
    """``array<int>``: the byte of the text at which each token ends, to map tokens back to the text."""

    @F.arrow_udf("array<int>")
    def spans(lists: pa.Array) -> pa.Array:
        sizes = np.array([len(t) for t in encoder_of(rank_file).tokens])
        return pa.array(
            [None if not x.is_valid else np.cumsum(sizes[x.values.to_numpy(zero_copy_only=False)]) for x in lists],
            pa.list_(pa.int32()),
        )

    return spans(ids)
