"""Find personal data in texts, also when it is disguised, at its place in the source text."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from fedipost.llm.common import documents, map_rows, span_columns, text_of

KINDS = ("email", "ip", "card", "phone")
SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int,base:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive digit runs: a match always begins and ends with a whole run, so none is read twice.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like Latin ones.
_HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
        "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoa",
        strict=True,
    )
)
_HOMOGLYPHS |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
_HOMOGLYPHS |= {"﹫": "@", "․": ".", "。": ".", "‐": "-", "‑": "-", "–": "-", " ": " "}
_HOMOGLYPHS |= dict.fromkeys("​‌‍⁠﻿­", "")  # invisible
# Digits spelled out in English, German, French and Spanish.
_DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_WORD = "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True))
_DIGIT_RUN = re.compile(rf"\b(?:(?:plus|\+)[\s-]*)?(?:{_WORD})(?:[\s,-]+(?:{_WORD}))+\b", re.IGNORECASE)
_SPELLED = re.compile(rf"(?:{_WORD}|[0-9])[\s,.-]+(?:{_WORD})\b|\b(?:{_WORD})[\s,.-]+[0-9]")
# A lone digit word between digits, or beside a single one; after a longer number it is an ordinary word.
_LONE_DIGIT = re.compile(
    rf"(?<=[0-9][\x20-])(?:{_WORD})(?=[\x20-][0-9])|(?<=[^0-9][0-9][\x20-])(?:{_WORD})\b|\b(?:{_WORD})(?=[\x20-][0-9](?![0-9]))",
    re.IGNORECASE,
)
_DOT_WORD = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+"
_DOT = re.compile(_DOT_WORD, re.IGNORECASE)
# Four numbers, some of them spelled; elsewhere a digit word beside a dot may be part of a name.
_IP_PART = rf"(?:[0-9]+|{_WORD})"
_SPELLED_IP = re.compile(rf"\b{_IP_PART}(?:(?:{_DOT_WORD}|\.){_IP_PART}){{3}}\b", re.IGNORECASE)
_IP_WORD = re.compile(rf"[0-9]+|{_WORD}", re.IGNORECASE)
# A bare ' at ' joins ordinary words too, so it only counts before a domain with a disguised dot.
_AT = re.compile(
    rf"\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|\s+@\s+|\s+at\s+(?=[a-z0-9-]+(?:{_DOT_WORD})[a-z0-9-])", re.IGNORECASE
)
# Last parts of an address disguised by bare words only; country codes that are common words are left out.
_ENDING = re.compile(
    r"\.(com|org|net|edu|gov|mil|info|biz|name|app|dev|io|co|ai|eu|uk|us|ca|au|nz|ie|de|fr|es|ch|nl|pt|pl|se|dk|jp|cn|br|mx|ru"
    r"|example|test|invalid|localhost)$",
    re.IGNORECASE,
)
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|dot|[.@])\s*[\])}>]|\s@\s")
_ODD = re.compile("[" + "".join(map(re.escape, _HOMOGLYPHS)) + "]")
# What nobody writes between ordinary words: brackets around at or dot, a real @, look-alike characters.
_PLAIN_DISGUISE = re.compile(rf"{_BRACKETED.pattern}|@|(?!\s){_ODD.pattern}", re.IGNORECASE)
_ANY_ENDING = re.compile(r"[A-Za-z0-9]\.(?:[A-Za-z]{2,}|xn--[A-Za-z0-9-]+)$")


def luhn(digits: str) -> bool:
    """True when the digits pass the Luhn check."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ outwards in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at + 1) if start < at else None
        done = m.end() if m else at + 1
        if m:
            yield start, done
        at = text.find("@", done)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Undisguised personal data of one text as (kind, start, end)."""
    found = [("email", *s) for s in emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


class Transducer:
    """A text being rewritten that remembers which source characters each piece came from."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))
        self.changed = [False] * len(text)

    def rewrite(self, pattern: re.Pattern, replacement) -> None:
        """Replace each match by ``replacement(match)``; its characters map to the whole match."""
        out, starts, ends, changed, done = [], [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            new = replacement(m)
            out += [self.text[done:a], new]
            starts += self.starts[done:a] + [self.starts[a]] * len(new)
            ends += self.ends[done:a] + [self.ends[b - 1]] * len(new)
            changed += self.changed[done:a] + [True] * len(new)
            done = b
        if done:
            self.text = "".join(out) + self.text[done:]
            self.starts = starts + self.starts[done:]
            self.ends = ends + self.ends[done:]
            self.changed = changed + self.changed[done:]


def _digits(m: re.Match) -> str:
    words = re.findall(r"[^\W\d_]+", m[0].lower())
    plus = "+" if "+" in m[0] or words[0] == "plus" else ""
    return plus + "".join(_DIGIT_WORDS.get(w, "") for w in words)


def _address(m: re.Match) -> str:
    return ".".join(_DIGIT_WORDS.get(p.lower(), p) for p in _IP_WORD.findall(m[0]))


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data that only shows once homoglyphs, spelled digits and at/dot words are undone."""
    low = text.lower()
    odd = not text.isascii() and _ODD.search(text)
    spelled = _SPELLED.search(low)
    joined = " dot " in low or "dot" in low and re.search(r"\sdot\s", low) or _BRACKETED.search(low)
    if not (odd or joined or spelled):
        return []
    t = Transducer(text)
    if odd:
        t.rewrite(_ODD, lambda m: _HOMOGLYPHS[m[0]])
    if spelled or odd:
        t.rewrite(_DIGIT_RUN, _digits)
        t.rewrite(_LONE_DIGIT, _digits)
    if joined or spelled or odd:
        t.rewrite(_SPELLED_IP, _address)
    if joined or odd:
        t.rewrite(_AT, lambda m: "@")
        t.rewrite(_DOT, lambda m: ".")
    found = []
    spans = plain_spans(t.text)
    if spelled or odd:  # a number read out digit by digit needs no plus sign
        for m in re.finditer(r"(?<![0-9+])[0-9]{10,15}(?![0-9])", t.text):
            if all(t.changed[m.start() : m.end()]) and not any(s < m.end() and m.start() < e for _, s, e in spans):
                spans.append(("phone", *m.span()))
    for kind, a, b in spans:
        if not any(t.changed[a:b]):
            continue
        start, end = t.starts[a], t.ends[b - 1]
        if kind == "email":
            ending = _ANY_ENDING if _PLAIN_DISGUISE.search(text, start, end) else _ENDING
            if not ending.search(t.text[a:b]):
                continue
        found.append((kind, start, end))
    return found


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All spans of one text as (kind, start, end, base), by start, then kind."""
    base = plain_spans(text)
    added = [
        (k, s, e) for k, s, e in disguised_spans(text) if not any(s2 <= s and e <= e2 for _, s2, e2 in base)
    ]
    order = {k: i for i, k in enumerate(KINDS)}
    return sorted([(*s, True) for s in base] + [(*s, False) for s in added], key=lambda s: (s[1], order[s[0]]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id and its spans (kind, start, end, base).

    Offsets count code points of the source text, end exclusive.  ``base`` is true for
    plain e-mail and IP addresses, card and phone numbers, and false for those that show
    only after undoing a disguise; the latter may extend one of the former but never lie
    within it.  Null and empty
    texts have no spans; repeated rows are scanned each for itself; an empty table gives
    no rows.  Columns other than doc_id and text are ignored.
    """

    def rows(batches):
        for b in batches:
            spans = [
                [{"kind": k, "start": s, "end": e, "base": own} for k, s, e, own in personal_spans(t)] for t in b["text"]
            ]
            yield {"doc_id": b["doc_id"], "spans": spans}

    return map_rows(docs.select("doc_id", text_of().alias("text")), rows, SPANS)


def scan_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Count and locate personal data in every document: one row per document."""
    return span_columns(find_personal_data(documents(spark, base)), KINDS)
