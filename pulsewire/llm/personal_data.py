"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find the usual notations. A character-level tagger, which learned from
what the patterns found and from the same values written in other ways, adds
those that the patterns miss. What it adds has to pass the same checks as the
patterns' finds (number ranges, digit counts, checksum), so other numbers stay.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.span_tagger import SpanTagger, codes_of

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]

# An address has its local part before the sign, and a domain with a dot after it.
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is only tried from its first one, and never given back: long runs of digits take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Characters of one window and of the part that it shares with the next; the tagger's spans are shorter than that part.
WINDOW, SHARED = 160, 64
#: Windows scored at once.
WINDOWS_AT_ONCE = 512
# Every value of the four kinds has a digit or an at sign, so a window without one holds nothing to find.
TELLING = re.compile("[0-9@]")


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def has_valid_checksum(digits: str) -> bool:
    """The Luhn checksum of card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_plausible(kind: str, text: str) -> bool:
    """Whether a value can be of its kind, however it is written."""
    if kind == "email":
        return re.search(r"[A-Za-z0-9].*@.*[A-Za-z0-9]\W*\.\W*[A-Za-z0-9]", text, re.DOTALL) is not None
    if kind == "ip":
        numbers = re.findall("[0-9]+", text)
        return len(numbers) == 4 and all(int(n[-4:]) <= 255 and len(n.lstrip("0")) <= 3 for n in numbers)
    digits = digits_of(text)
    return 14 <= len(digits) <= 19 and has_valid_checksum(digits) if kind == "card" else 10 <= len(digits) <= 15


def in_reading_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: the leftmost matches of each kind that do not overlap, without implausible ones."""
    found = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_plausible(kind, m.group())]
    return in_reading_order(found)


def best_apart(scored: list[tuple[float, Span]]) -> list[Span]:
    """The spans of highest total score among those that do not overlap."""
    scored = sorted(set(scored), key=lambda s: (s[1][2], s[1][1], s[0], s[1][0]))
    ends = [span[2] for _, span in scored]
    totals, chosen = [0.0], [None]
    for i, (score, span) in enumerate(scored):
        before = bisect_right(ends, span[1], 0, i)
        taken = totals[before] + score
        chosen.append((before, span) if taken > totals[-1] else None)
        totals.append(max(taken, totals[-1]))
    spans, i = [], len(scored)
    while i > 0:
        if chosen[i] is None:
            i -= 1
        else:
            spans.append(chosen[i][1])
            i = chosen[i][0]
    return spans[::-1]


class Finder:
    """Pattern and tagger together, over many texts at once."""

    def __init__(self, tagger: SpanTagger):
        self.tagger = tagger

    def scored_spans(self, windows: list[tuple[int, int, str]]) -> list[tuple[int, float, Span]]:
        """``(text, score, span)`` for what the tagger marks in windows given as ``(text, start, characters)``."""
        scores = self.tagger.emissions(codes_of([w for *_, w in windows], WINDOW))
        labels = self.tagger.labels_of(scores)
        found = []
        for row in np.flatnonzero(labels.any(axis=1)).tolist():
            text, start, characters = windows[row]
            path = labels[row]
            for first in np.flatnonzero(path % 2 == 1).tolist():
                last = first + 1
                while last < len(characters) and path[last] == path[first] + 1:
                    last += 1
                gain = scores[np.arange(first, last), row, path[first:last]] - scores[first:last, row, 0]
                found.append((text, float(gain.sum()), (KINDS[path[first] // 2], start + first, start + last)))
        return found

    def find(self, texts: list[str | None]) -> list[tuple[list[Span], list[Span]]]:
        """For each text, the patterns' spans and those that the tagger adds beside them."""
        known = [pattern_spans(t) if t else [] for t in texts]
        marked: list[list[tuple[float, Span]]] = [[] for _ in texts]
        windows: list[tuple[int, int, str]] = []

        def score() -> None:
            for text, gain, span in self.scored_spans(windows) if windows else []:
                marked[text].append((gain, span))
            windows.clear()

        for i, text in enumerate(texts):
            for start in range(0, max(1, len(text or "") - SHARED), WINDOW - SHARED):
                if TELLING.search(text or "", start, start + WINDOW):
                    windows.append((i, start, text[start:start + WINDOW]))
                    if len(windows) == WINDOWS_AT_ONCE:
                        score()
        score()
        return [(spans, self.added(text or "", spans, own)) for text, spans, own in zip(texts, known, marked)]

    @staticmethod
    def added(text: str, known: list[Span], marked: list[tuple[float, Span]]) -> list[Span]:
        """The tagger's spans of all windows of a text reconciled: trimmed, plausible, apart from known ones and each other."""
        taken = sorted((start, end) for _, start, end in known)
        starts, ends, reach = [s for s, _ in taken], [], 0
        for _, end in taken:
            reach = max(reach, end)
            ends.append(reach)
        free = []
        for gain, (kind, start, end) in marked:
            while start < end and text[start].isspace():
                start += 1
            while end > start and text[end - 1].isspace():
                end -= 1
            before = bisect_right(starts, end - 1)
            if (before == 0 or ends[before - 1] <= start) and is_plausible(kind, text[start:end]):
                free.append((gain, (kind, start, end)))
        return best_apart(free)


def find_personal_data(text: Column, tagger: SpanTagger) -> Column:
    """``struct<known, added>``: spans (kind, start, end in code points, end exclusive) that patterns find, and others.

    Both are in reading order and empty for a null or empty text. The tagger reads
    windows of 160 characters that share 64 with the next, so it finds values of
    up to 64 characters whole; the patterns have no such bound. Of the spans it marks
    in all windows of a text, the best ones that do not overlap are kept.
    """
    kind, finder = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]), Finder(tagger)

    @F.arrow_udf(f"struct<known:{SPANS},added:{SPANS}>")
    def find(texts: pa.Array) -> pa.Array:
        found = finder.find(texts.to_pylist())
        known, added = (
            pa.array([[dict(zip(("kind", "start", "end"), s)) for s in pair[side]] for pair in found], pa.list_(kind)) for side in (0, 1)
        )
        return pa.StructArray.from_arrays([known, added], ["known", "added"])

    return find(text)


# ------------------------------------------------------------------ learning

#: Passages that the tagger learns from, at most; half of them are then written anew.
PASSAGES = 3000
#: Numbers and words that are none of the four kinds, for the tagger to tell apart.
OTHERS = ("{y}-{m:02}-{m:02}", "{m:02}:{n:02}", "{n},{h}.{n:02}", "v{m}.{n}.{m}", "{h}.{n} EUR", "#{y}{h}", "{y}/{y}", "@team", "no. {h}{h}", "{n}%", "{m}.{m}.{y}")


def passage_of(text: str | None, around: int = 60) -> tuple[str, list[Span]] | None:
    """A value or other number of a text, picked by its hash, with what stands around it and the spans there."""
    places = [m.start() for m in re.finditer("[0-9@]+", text or "")]
    if not places:
        return None
    spans = pattern_spans(text)
    if spans and crc32(text.encode("utf-8", "surrogatepass")) % 4:
        places = [s[1] for s in spans]
    place = places[crc32(text.encode("utf-8", "surrogatepass")) // 4 % len(places)]
    begin, end = max(0, place - around), place + WINDOW - around
    return text[begin:end], [(k, max(s, begin) - begin, min(e, end) - begin) for k, s, e in spans if s < end and e > begin]


def labelled_passages(texts: DataFrame, column: str, count: int = PASSAGES) -> DataFrame:
    """``text, spans``: at most ``count`` passages of all texts with a digit or at sign, chosen by hash, with the patterns' spans."""

    @F.arrow_udf(f"struct<text:string,spans:{SPANS}>")
    def pick(values: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        picked = [passage_of(v) for v in values.to_pylist()]
        rows = [p and {"text": p[0], "spans": [dict(zip(("kind", "start", "end"), s)) for s in p[1]]} for p in picked]
        return pa.array(rows, pa.struct([("text", pa.string()), ("spans", pa.list_(kind))]))

    passages = texts.select(pick(F.col(column)).alias("p")).select("p.text", "p.spans").where(F.col("text").isNotNull())
    return passages.orderBy(F.xxhash64("text"), "text").limit(count)


def written_anew(kind: str, value: str, rng: random.Random) -> str:
    """The same value in a notation that the patterns do not know."""
    if kind == "email":
        return value.replace("@", rng.choice([" @ ", "(@)", "[@]", " (@) "]))
    if kind == "ip":
        return value.replace(".", rng.choice(["[.]", " . ", "(.)"]))
    digits = digits_of(value)
    if kind == "card":
        return rng.choice([".", "  ", " - ", "/", "_"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    country, area, middle, last = digits[:-10], digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice(["({a}) {m}-{l}", "{a}-{m}-{l}", "{a}.{m}.{l}", "00{c} {a} {m} {l}", "{a} {m} {l}", "+{c}/{a}/{m}/{l}", "{a}/{m}{l}"]).format(
        c=country, a=area, m=middle, l=last)


def rewrite(text: str, spans: list[Span], rng: random.Random) -> tuple[str, list[Span]]:
    """A passage with its values written anew, and some other number beside them."""
    out, moved, end = "", [], 0
    for kind, start, stop in sorted(spans, key=lambda s: s[1]):
        if start < end:
            continue
        value = written_anew(kind, text[start:stop], rng)
        out += text[end:start]
        moved.append((kind, len(out), len(out) + len(value)))
        out, end = out + value, stop
    out += text[end:]
    other = rng.choice(OTHERS).format(y=rng.randint(1900, 2099), m=rng.randint(1, 12), n=rng.randint(10, 99), h=rng.randint(100, 999)) + " "
    gaps = [m.end() for m in re.finditer(" ", out) if not any(s < m.end() < e for _, s, e in moved)]
    at = rng.choice(gaps) if gaps else 0
    shift = len(other)
    return out[:at] + other + out[at:], [(k, s + shift * (s >= at), e + shift * (s >= at)) for k, s, e in moved]


def train_tagger(passages: list[tuple[str, list[Span]]], steps: int = 300, seed: int = 0) -> SpanTagger:
    """A tagger for the four kinds that learned from passages with their spans, as they are and written anew.

    Without passages it marks nothing.
    """
    tagger = SpanTagger(len(KINDS), seed=seed)
    if not passages:
        tagger.weights["bias"][0] = 1e6
        return tagger
    rng = random.Random(seed)
    passages = passages + [rewrite(*p, rng) for p in passages]
    codes = codes_of([text[:WINDOW] for text, _ in passages], WINDOW)
    labels = np.zeros(codes.shape, np.uint8)
    for row, (_, spans) in zip(labels, passages):
        for kind, start, end in sorted(spans, key=lambda s: -KINDS.index(s[0])):
            if start < WINDOW:
                row[start:end] = 2 + 2 * KINDS.index(kind)
                row[start] -= 1
        inside = np.flatnonzero((row > 0) & (row % 2 == 0))
        # Where one span covers the beginning of another, the rest begins anew.
        for i in inside.tolist():
            if i == 0 or row[i - 1] not in (row[i], row[i] - 1):
                row[i] -= 1
    tagger.fit(codes, labels, steps=steps, seed=seed)
    return tagger


def learn_from_texts(texts: DataFrame, column: str, count: int = PASSAGES) -> SpanTagger:
    """A tagger that learned, in one task, from at most ``count`` passages of ``texts``."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        tagger = train_tagger([(r["text"], [(s["kind"], s["start"], s["end"]) for s in r["spans"]]) for r in rows])
        yield pa.record_batch({"name": pa.array(list(tagger.weights)), "weights": pa.array([w.tobytes() for w in tagger.weights.values()])})

    learned = labelled_passages(texts, column, count).coalesce(1).mapInArrow(learn, "name string, weights binary").collect()
    tagger = train_tagger([])
    for row in learned:
        tagger.weights[row.name] = np.frombuffer(row.weights, np.float32).reshape(tagger.weights[row.name].shape)
    return tagger
