"""Post text cleaning, tokenising and extraction, as native Column expressions.

The cleaner runs eleven steps in a fixed order; the order matters (a link can
swallow the closing bracket of a ``[...]`` span, mentions go before links, so
``http@x`` keeps ``http``). Each step is its own function so that an audit view
can show every intermediate value, and :func:`clean_text` chains them into one
expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten stop words the cleaner removes after tokenising.
STOPWORDS = ("a", "an", "and", "for", "from", "in", "of", "on", "the", "to")

# Unicode whitespace (the characters for which Python's str.isspace is true):
# tab through carriage return, the four information separators U+001C-U+001F,
# space, next line U+0085, and the Unicode separators (category Z), which hold
# the no-break spaces, the U+2000-U+200A spaces and the line/paragraph separators.
WHITESPACE_CLASS = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"
NON_SPACE = f"[^{WHITESPACE_CLASS}]"
SPACE_RUN = f"[{WHITESPACE_CLASS}]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_text(c: Column | str) -> Column:
    """Step 1: Unicode lower-case."""
    return F.lower(_c(c))


def drop_apostrophes(c: Column | str) -> Column:
    """Step 2: delete ASCII apostrophes, so ``don't`` becomes ``dont``."""
    return F.translate(_c(c), "'", "")


def drop_mentions(c: Column | str) -> Column:
    """Step 3: delete ``@`` with the longest following run of ``[a-z0-9_]``."""
    return F.regexp_replace(_c(c), r"@[a-z0-9_]+", "")


def drop_hashtags(c: Column | str) -> Column:
    """Step 4: delete ``#`` with the longest following run of ``[a-z0-9_]``."""
    return F.regexp_replace(_c(c), r"#[a-z0-9_]+", "")


def drop_links(c: Column | str) -> Column:
    """Step 5: delete ``http`` and the non-whitespace run after it (at least one char)."""
    return F.regexp_replace(_c(c), f"http{NON_SPACE}+", "")


def marks_to_space(c: Column | str) -> Column:
    """Step 6: turn ``(``, ``)``, ``!`` and ``?`` into spaces."""
    return F.regexp_replace(_c(c), r"[()!?]", " ")


def brackets_to_space(c: Column | str) -> Column:
    """Step 7: replace each shortest ``[...]`` span that holds no line feed by a space."""
    return F.regexp_replace(_c(c), r"\[[^\]\n]*\]", " ")


def non_alnum_to_space(c: Column | str) -> Column:
    """Step 8: turn every character outside ``a-z0-9`` into a space."""
    return F.regexp_replace(_c(c), r"[^a-z0-9]", " ")


def alnum_tokens(c: Column | str) -> Column:
    """Step 9: the maximal ``[a-z0-9]`` runs, in order, with no empty tokens."""
    return F.regexp_extract_all(_c(c), F.lit(r"[a-z0-9]+"), 0)


def drop_stopwords(tokens: Column | str, stopwords=STOPWORDS) -> Column:
    """Step 10: remove stop words, keeping order and repeats."""
    words = F.array(*[F.lit(w) for w in stopwords])
    return F.filter(_c(tokens), lambda t: ~F.array_contains(words, t))


def join_tokens(tokens: Column | str) -> Column:
    """Step 11: join tokens with single spaces."""
    return F.array_join(_c(tokens), " ")


def clean_steps(text: Column | str) -> list[tuple[str, Column]]:
    """Every intermediate value of the cleaner, named ``s1_lower`` .. ``s11_joined``."""
    s1 = lower_text(text)
    s2 = drop_apostrophes(s1)
    s3 = drop_mentions(s2)
    s4 = drop_hashtags(s3)
    s5 = drop_links(s4)
    s6 = marks_to_space(s5)
    s7 = brackets_to_space(s6)
    s8 = non_alnum_to_space(s7)
    s9 = alnum_tokens(s8)
    s10 = drop_stopwords(s9)
    s11 = join_tokens(s10)
    return [
        ("s1_lower", s1), ("s2_apostrophe", s2), ("s3_mentions", s3),
        ("s4_hashtags", s4), ("s5_links", s5), ("s6_marks", s6),
        ("s7_brackets", s7), ("s8_ascii", s8), ("s9_tokens", s9),
        ("s10_kept", s10), ("s11_joined", s11),
    ]


def clean_tokens(text: Column | str) -> Column:
    """Tokens of the cleaned text (steps 1-10); NULL for NULL text."""
    return dict(clean_steps(text))["s10_kept"]


def clean_text(text: Column | str) -> Column:
    """The cleaned text: only ``a-z0-9`` words joined by single spaces; NULL for NULL."""
    return join_tokens(clean_tokens(text))


def simple_tokens(text: Column | str) -> Column:
    """Lower-case, then the maximal ``[a-z0-9]`` runs; used for sentences."""
    return alnum_tokens(lower_text(text))


def sentences(text: Column | str) -> Column:
    """Split raw text at every whitespace run that directly follows ``.``, ``!`` or ``?``.

    Pieces are kept exactly (trailing empty piece included); ``""`` gives one
    empty sentence and NULL gives NULL.
    """
    return F.split(_c(text), f"(?<=[.!?]){SPACE_RUN}", -1)


def hashtags(text: Column | str) -> Column:
    """Lower-cased hashtags: ``#`` then the longest ``[A-Za-z0-9_]`` run, anywhere."""
    found = F.regexp_extract_all(_c(text), F.lit(r"#([A-Za-z0-9_]+)"), 1)
    return F.transform(found, lambda t: F.lower(t))


def mentions(text: Column | str) -> Column:
    """Lower-cased mentioned handles: ``@`` then the longest ``[A-Za-z0-9_]`` run."""
    found = F.regexp_extract_all(_c(text), F.lit(r"@([A-Za-z0-9_]+)"), 1)
    return F.transform(found, lambda t: F.lower(t))


def space_split(value: Column | str) -> Column:
    """Split at every single space, keeping empty tokens (``""`` gives one empty token)."""
    return F.split(_c(value), " ", -1)
