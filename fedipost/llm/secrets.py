"""Find credentials in texts: fixed patterns, and strings of high sliding-window entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from fedipost.llm.common import documents, map_rows, span_columns, text_of

KINDS = ("assign", "access", "hex")
SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int,base:boolean>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run of 16 or more is the whole maximal run: shorter ones can't match at any start.
_HEX = re.compile(r"[0-9a-f]{16,}")
# Letters in the usual case of words: lower, upper, capitalized or camel case.
_SHORT = "As|At|Be|By|Do|Id|If|In|Is|My|No|Of|On|Or|To|Up"
_WORDS = rf"[A-Z]*+[a-z]*+(?:[A-Z]++[a-z]{{2,}}+|(?:{_SHORT})(?![a-z]))*+[A-Z]*+"
# Strings that look random but are no credentials: UUIDs, numbers with separators,
# published example keys, alphabet and digit sequences, and words, also joined by separators.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9+/_=-]+",
    r".*EXAMPLE.*",
    r".*(abcdefghij|ABCDEFGHIJ|0123456789).*",
    rf"(?:[0-9]++|{_WORDS})(?:[-_/=+]++(?:[0-9]++|{_WORDS}))*+",
)
WINDOW = 20
_RUN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+")
# Bits per character a window must reach, by the smallest class holding all its characters.
THRESHOLDS = {"hex": 3.0, "letters": 3.6, "alphanumeric": 3.6, "base64": 3.6}


def char_class(text: str) -> str:
    """The smallest character class that holds every character of ``text``."""
    if re.fullmatch(r"[0-9a-f]*|[0-9A-F]*", text):
        return "hex"
    if text.isalpha():
        return "letters"
    return "alphanumeric" if text.isalnum() else "base64"


def window_entropies(text: str, window: int) -> list[float]:
    """Shannon entropy in bits of every window of ``text``, from incrementally kept counts.

    Moving on by one character changes two counts, so each step costs the same for any
    window length.  Texts shorter than the window give one value for the whole text.
    """
    n = min(window, len(text))
    if not n:
        return []
    part = [0.0, *(c * math.log2(c) for c in range(1, n + 2))]
    counts: dict[str, int] = {}
    total = 0.0
    out = []
    for i, c in enumerate(text):
        k = counts.get(c, 0)
        counts[c] = k + 1
        total += part[k + 1] - part[k]
        if i >= n:
            k = counts[gone := text[i - n]]
            counts[gone] = k - 1
            total += part[k - 1] - part[k]
        if i >= n - 1:
            out.append(math.log2(n) - total / n)
    return out


def random_part(text: str, window: int = WINDOW) -> tuple[int, int] | None:
    """Start and end of the part of ``text`` whose windows reach their class's entropy."""
    least = THRESHOLDS[char_class(text)]
    high = [i for i, h in enumerate(window_entropies(text, window)) if h >= least]
    return (high[0], high[-1] + min(window, len(text))) if high else None


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Maximal runs of credential characters, at least ``WINDOW`` long."""
    return (m.span() for m in _RUN.finditer(text))


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[str, int, int, bool]]:
    """All spans of one text as (kind, start, end, base), by start, then kind."""
    found = []
    low = text.lower()
    if any(w in low for w in _ASSIGN_WORDS):
        found += [("assign", *m.span(), True) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), True) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span(), True) for m in _HEX.finditer(text)]
    known = [(s, e) for _, s, e, _ in found]
    for start, end in candidates(text):
        if any(s < end and start < e for s, e in known) or allowed.fullmatch(text, start, end):
            continue
        if part := random_part(text[start:end]):
            found.append(("entropy", start + part[0], start + part[1], False))
    order = {k: i for i, k in enumerate((*KINDS, "entropy"))}
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def find_secrets(docs: DataFrame, allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """Secrets of every document: doc_id and its spans (kind, start, end, base).

    Offsets count code points, end exclusive.  Kinds ``assign``, ``access`` and ``hex``
    come from fixed patterns (``base`` true).  ``entropy`` spans are other strings whose
    sliding-window entropy reaches the threshold of their character class, unless one of
    the ``allowed`` patterns matches the whole string.  Null and empty texts have no
    spans; repeated rows are scanned each for itself; an empty table gives no rows.
    Columns other than doc_id and text are ignored.
    """
    pattern = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")

    def rows(batches):
        for b in batches:
            spans = [
                [{"kind": k, "start": s, "end": e, "base": own} for k, s, e, own in secret_spans(t, pattern)]
                for t in b["text"]
            ]
            yield {"doc_id": b["doc_id"], "spans": spans}

    return map_rows(docs.select("doc_id", text_of().alias("text")), rows, SPANS)


def scan_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Count and locate secrets in every document: one row per document."""
    return span_columns(find_secrets(documents(spark, base)), KINDS)
