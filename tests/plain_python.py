"""Brute-force, single-process versions of the token jobs, used to check the Spark jobs.

They follow the job descriptions literally (every term tried for every word,
no candidate index) and are only meant for small test tables.
"""

from __future__ import annotations

import regex

WD = r"\p{L}\p{N}_"
WS = r"\t-\r\x1c-\x20\x85\p{Z}"
TOKEN = regex.compile(
    rf"(?i)[{WD}]+?(?=n['’]t(?![{WD}]))|(?i:n['’]t)(?![{WD}])"
    rf"|(?<=[{WD}])(?i:['’](?:s|re|ve|ll|d|m))(?![{WD}])|[{WD}]+|[^{WS}]"
)
WORD = regex.compile(r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*")
DIGIT = regex.compile(r"\p{N}")


def tokens(text):
    return [] if text is None else TOKEN.findall(text)


def osa(a: str, b: str) -> int:
    m, n = len(a), len(b)
    d = [[0] * (n + 1) for _ in range(m + 1)]
    for i in range(m + 1):
        d[i][0] = i
    for j in range(n + 1):
        d[0][j] = j
    for i in range(1, m + 1):
        for j in range(1, n + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[m][n]


def best_term(word: str, terms: dict[str, int], max_distance: int = 2):
    best = None
    for t, f in terms.items():
        if abs(len(t) - len(word)) > max_distance:
            continue
        dist = osa(word, t)
        if dist <= max_distance:
            k = (dist, -f, t)
            if best is None or k < best:
                best = k
    return None if best is None else (best[2], best[0])


def fix_spelling(text, terms, cache=None):
    if text is None:
        return None
    cache = {} if cache is None else cache
    out = []
    for w in WORD.findall(text.lower()):
        if w in terms or DIGIT.search(w):
            out.append(w)
            continue
        if w not in cache:
            cache[w] = best_term(w, terms)
        out.append(cache[w][0] if cache[w] else w)
    return " ".join(out)


def fix_word_boundaries(text, terms, cache=None):
    if text is None:
        return None
    cache = {} if cache is None else cache
    words = WORD.findall(text.lower())
    merged, known, i = [], [], 0
    while i < len(words):
        if i + 1 < len(words):
            a, b = words[i], words[i + 1]
            if (a not in terms or b not in terms) and (a + b) in terms:
                merged.append(a + b)
                known.append(True)
                i += 2
                continue
        merged.append(words[i])
        known.append(words[i] in terms)
        i += 1
    out = []
    for w, k in zip(merged, known):
        if k:
            out.append(w)
            continue
        if w not in cache:
            cache[w] = best_term(w, terms, 1)
        if cache[w] is not None:
            out.append(w)
            continue
        best = None
        for cut in range(1, len(w)):
            left, right = w[:cut], w[cut:]
            if left in terms and right in terms:
                key = (-(terms[left] * terms[right]), cut)
                if best is None or key < best[0]:
                    best = (key, f"{left} {right}")
        out.append(best[1] if best else w)
    return " ".join(out)


def tag(token: str, lexicon: dict[str, str]) -> str:
    w = token.lower()
    if w in lexicon:
        return lexicon[w]
    if regex.fullmatch(r"\p{Nd}+([.,]\p{Nd}+)*", token):
        return "CD"
    if not regex.search(r"[\p{L}\p{Nd}]", token):
        return "SYM"
    for suffix, t in (("ing", "VBG"), ("ed", "VBD"), ("ly", "RB"), ("est", "JJS")):
        if w.endswith(suffix):
            return t
    return "NN"


def word_class(tag_: str | None) -> str:
    first = (tag_ or "")[:1]
    return {"J": "a", "V": "v", "N": "n", "R": "r"}.get(first, "n")


REWRITES = {
    "n": [("s", ""), ("ses", "s"), ("xes", "x"), ("ches", "ch"), ("shes", "sh"), ("ies", "y"), ("men", "man")],
    "v": [("s", ""), ("es", ""), ("ed", ""), ("ing", ""), ("ies", "y"), ("es", "e"), ("ed", "e"), ("ing", "e")],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
}


def lemma(token: str, cls: str, exceptions: dict, lemmas: set) -> str:
    if (token, cls) in exceptions:
        return exceptions[(token, cls)]
    if (token, cls) in lemmas:
        return token
    cands = [
        token[: len(token) - len(s)] + r
        for s, r in REWRITES.get(cls, [])
        if token.endswith(s) and (token[: len(token) - len(s)] + r, cls) in lemmas
    ]
    return min(cands, key=lambda c: (len(c), c)) if cands else token


def lemmatize(text, lexicon, exceptions, lemmas):
    if text is None:
        return None
    out = []
    for t in tokens(text.lower()):
        out.append(lemma(t, word_class(tag(t, lexicon)), exceptions, lemmas))
    return " ".join(out)
