"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each with the path of elements from the root
down to it. All blocks of one path share a score: how much text they hold per
block, with punctuation as a sign of prose and links as a sign of menus. Scores
are smoothed over the paths that share a container and fused with the share of
the page's text there, and every path above a threshold is content. Lists,
tables and quotes count as part of the container whose paragraphs they stand
among. Elements that never hold an article's text (menus, footers, notices,
forms, comments) take no part.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|select|svg|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that format text within a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements that set off a part of the text around them.
_PARTS = frozenset("ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote figure figcaption pre".split())
_ASIDE = frozenset("nav header footer aside form button menu dialog head".split())
#: Words in class, id or role that name something beside the article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|form|header|menu|modal|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|replies|reply|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
#: Share of the best path's score that makes a path content.
THRESHOLD = 0.1


def text_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int]]:
    """``(path, text, characters in links)`` of each block outside menus and the like, in page order."""
    stack: list[tuple[str, bool]] = []  # block elements that are open, and whether they are beside the article
    parts: list[str] = []
    linked = links = at = 0

    def block() -> Iterator[tuple[tuple[str, ...], str, int]]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not any(aside for _, aside in stack):
            yield tuple(tag for tag, _ in stack), text, linked
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            parts.append(html.unescape(page[at : m.start()]))
            linked += len(parts[-1]) if links else 0
        at = m.end()
        if m["tag"] is None:
            continue
        tag, names = m["tag"].lower(), ""
        if tag == "a":
            links = 0 if m["end"] else 1
        if m["attributes"]:
            names = " ".join(filter(None, (x for found in _NAMES.findall(m["attributes"]) for x in found)))
        aside = tag in _ASIDE or bool(names and _ASIDE_NAMES.search(names))
        if tag in _INLINE and not aside and not (m["end"] and any(t == tag for t, _ in stack)):
            continue
        yield from block()
        if tag in _VOID:
            continue
        open_tags = [t for t, _ in stack]
        if m["end"]:
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            continue
        if tag in _SELF_CLOSING and open_tags and open_tags[-1] == tag:
            stack.pop()
        elif open_tags and open_tags[-1] == "p" and tag not in _INLINE:
            stack.pop()
        stack.append((tag, aside))
    parts.append(html.unescape(page[at:]))
    yield from block()


def container(path: tuple[str, ...]) -> tuple[str, ...]:
    """What a path is smoothed over: the article or main element around it, or else its parent."""
    for i in reversed(range(len(path))):
        if path[i] in ("article", "main"):
            return path[: i + 1]
    return path[:-1]


def surroundings(path: tuple[str, ...], holders: set[tuple[str, ...]]) -> tuple[str, ...] | None:
    """The nearest of ``holders`` around the list, table or quote that ``path`` is in."""
    for i in range(len(path) - 1, 0, -1):
        if path[:i] in holders:
            return path[:i]
        if path[i - 1] not in _PARTS:
            return None
    return None


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line breaks; empty if the page has none."""
    blocks = list(text_blocks(page or ""))
    size: dict[tuple[str, ...], list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, linked in blocks:
        for k, x in enumerate((1, len(text), len(_PUNCTUATION.findall(text)), min(linked, len(text)))):
            size[path][k] += x
    if not size:
        return ""
    ratio = {p: (chars - linked) / n * (1 + marks / n) for p, (n, chars, marks, linked) in size.items()}
    around: dict[tuple[str, ...], list[tuple[str, ...]]] = defaultdict(list)
    for path in size:
        around[container(path)].append(path)
    total = sum(x[1] for x in size.values())
    score, weight = {}, {}
    for holder, near in around.items():
        chars = sum(size[p][1] for p in near)
        smooth = sum(ratio[p] * size[p][1] for p in near) / chars
        share = sum(size[p][1] - size[p][3] for p in near) / total
        score |= {p: (ratio[p] + smooth) / 2 * share for p in near}
        weight[holder] = smooth, share
    least = THRESHOLD * max(score.values())
    chosen = {p for p in size if score[p] >= least and score[p] > 0}
    holders = {container(p) for p in chosen}
    for p in size.keys() - chosen:
        # Nothing but links is a menu wherever it stands.
        if ratio[p] > 0 and (holder := surroundings(p, holders)):
            smooth, share = weight[holder]
            if (ratio[p] + smooth) / 2 * share >= least:
                chosen.add(p)
    return "\n".join(text for path, text, _ in blocks if path in chosen)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of each row of ``pages``; a null or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.record_batch({
                "page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            })

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )
