"""Column expressions for the text-cleaning steps.

Every function maps a string ``Column`` to a string ``Column`` with built-in
expressions only, so chained steps fuse into one generated projection and
run in the executor JVM.  Null in gives null out.

The character classes are spelled out for Java regular expressions because
bare ``\\w``, ``\\d`` and ``\\s`` are ASCII-only in Spark, while post text is
multilingual.  The same spellings work unchanged in RE2 (DuckDB), which the
SQL check queries use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace inside [...]: tab, LF, VT, FF, CR, U+001C..U+001F, space,
# U+0085 and every Unicode separator (category Z, e.g. U+00A0, U+3000).
WS = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"
# Word characters inside [...]: Unicode letters, numbers and underscore.
WD = r"\p{L}\p{N}_"

# A markup tag at collection: '<', one or more characters other than '<'
# (line breaks included), then the nearest '>'.
MARKUP_TAG = r"<[^<]+?>"
# Leading or trailing whitespace run.
EDGE_SPACE = rf"^[{WS}]+|[{WS}]+\z"
# Reply and quote artifacts, letters in any case, no word boundaries.
ARTIFACTS = r"(?i)&quot;|quot|re:"
# A link: scheme or 'www.' up to the next whitespace, case-sensitive.
LINK = rf"(?:https?://|www\.)[^{WS}]+"
# A leftover HTML tag: '<' to the nearest '>' without a line feed between.
HTML_TAG = r"<[^>\n]*>"
# A mention or hashtag with the word that follows it.
SOCIAL_TAG = rf"[@#][{WD}]+"
# Decimal digits of any script (category Nd).
DIGITS = r"\p{Nd}+"
# Anything that is neither a word character nor whitespace.
PUNCTUATION = rf"[^{WD}{WS}]"
# A whitespace run.
SPACE_RUN = rf"[{WS}]+"
# A non-whitespace token.
NON_SPACE = rf"[^{WS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(c: Column | str) -> Column:
    """Remove every markup tag; '<>' and a lone '<' stay, entities stay encoded."""
    return F.regexp_replace(_col(c), MARKUP_TAG, "")


def flatten_newlines(c: Column | str) -> Column:
    """Turn each LF into a space, then strip Unicode whitespace from both ends."""
    return F.regexp_replace(F.translate(_col(c), "\n", " "), EDGE_SPACE, "")


def remove_artifacts(c: Column | str) -> Column:
    """Delete '&quot;', 'quot' and 're:' in any case, even inside words."""
    return F.regexp_replace(_col(c), ARTIFACTS, "")


def remove_urls(c: Column | str) -> Column:
    """Delete links from 'http://', 'https://' or 'www.' to the next whitespace."""
    return F.regexp_replace(_col(c), LINK, "")


def remove_html_tags(c: Column | str) -> Column:
    """Delete spans from '<' to the nearest '>' on the same line."""
    return F.regexp_replace(_col(c), HTML_TAG, "")


def remove_social_tags(c: Column | str) -> Column:
    """Delete '@' or '#' with the run of word characters after it."""
    return F.regexp_replace(_col(c), SOCIAL_TAG, "")


def remove_numbers(c: Column | str) -> Column:
    """Delete decimal digits of every script; superscripts and fractions stay."""
    return F.regexp_replace(_col(c), DIGITS, "")


def remove_punctuation(c: Column | str) -> Column:
    """Keep only letters, numbers, underscores and whitespace."""
    return F.regexp_replace(_col(c), PUNCTUATION, "")


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse whitespace runs to one space and drop a leading and trailing space."""
    return F.trim(F.regexp_replace(_col(c), SPACE_RUN, " "))


def lowercase(c: Column | str) -> Column:
    """Unicode full lower-case mapping, independent of locale."""
    return F.lower(_col(c).cast("string"))


def space_tokens(c: Column | str) -> Column:
    """Array of maximal non-whitespace runs; empty for empty text, null for null."""
    return F.regexp_extract_all(_col(c), F.lit(NON_SPACE), 0)


def remove_stopwords(c: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens whose lower-case form is listed; keep order, case and repeats.

    ``words`` is a bounded word list (see ``load_stop_words``); ``isin`` over
    it compiles to a hash-set lookup inside the generated projection.
    """
    listed = sorted({w.lower() for w in words})
    if not listed:
        return F.array_join(space_tokens(c), " ")
    kept = F.filter(space_tokens(c), lambda w: ~F.lower(w).isin(listed))
    return F.array_join(kept, " ")


# The pattern steps of the cleaning chain, in their fixed order.
PATTERN_STEPS = (
    ("remove_artifacts", remove_artifacts),
    ("remove_urls", remove_urls),
    ("remove_html_tags", remove_html_tags),
    ("remove_social_tags", remove_social_tags),
    ("remove_numbers", remove_numbers),
    ("remove_punctuation", remove_punctuation),
    ("normalize_whitespace", normalize_whitespace),
)


def clean_patterns(
    c: Column | str,
    stop_words: Iterable[str] | None = None,
    skip: Iterable[str] = (),
) -> Column:
    """The pattern-based chain: artifacts, links, HTML, social tags, numbers,
    punctuation, whitespace, lower-casing, then stop words when a list is given.

    ``skip`` names steps to leave out; the others keep their order.
    """
    skipped = set(skip)
    out = _col(c)
    for name, step in PATTERN_STEPS:
        if name not in skipped:
            out = step(out)
    out = lowercase(out)
    if stop_words is not None and "remove_stopwords" not in skipped:
        out = remove_stopwords(out, stop_words)
    return out
