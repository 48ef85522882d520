"""Source divergence against sums over all kept terms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from fedipost.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, lang string, source string, text string, term string, count long, v int"


def expected(rows, least, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        groups.add((lang, source))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for g, s in groups if g == lang]

        def shares(of, kept=kept, lang=lang):
            total = sum(counts[lang, s][t] for s in of for t in kept)
            return {t: 1 + 10**9 * (sum(counts[lang, s][t] for s in of) + 5) // (total + 5 * len(kept)) for t in kept}

        own, every = shares([source]), shares(sources)
        others = {s: shares([s]) for s in sources if s != source}
        pairs = sorted((-sum(abs(own[t] - p[t]) for t in kept), s.encode()) for s, p in others.items())
        terms = sorted((every[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > every[t])[:top]
        for part, ranked in (("pair", pairs), ("term", terms)):
            out += [(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_audit_matches_sums_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 50)
    monkeypatch.setattr(divergence, "BUCKET_ROWS", 40)
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", 2)
    monkeypatch.setattr(divergence, "FRESH", 10)
    rng = np.random.default_rng(5)
    words = [f"w{chr(97 + i)}" for i in range(26)] + ["Été", "ÉTÉ", "naïve", "WA", "x-y", "日本"]
    rows = [(["en", "fr", None][i % 3], f"s{i * i % 7}", " ".join(rng.choice(words, 12))) for i in range(150)]
    rows += [("en", None, None), ("de", "s1", "rare"), ("de", "s2", ""), rows[0]]
    docs = spark.createDataFrame([(i, *r, "x", 1, 2) for i, r in enumerate(rows)], SCHEMA)
    for least, top in ((5, 3), (30, 50)):
        assert sorted(tuple(r) for r in divergence.audit_sources(docs, least, top).collect()) == expected(rows, least, top)
    assert divergence.audit_sources(docs.limit(0)).isEmpty()


def test_skyband_holds_what_few_others_dominate():
    rng = np.random.default_rng(6)
    count, rare = rng.integers(1, 8, 200), rng.integers(1, 8, 200)
    names = [f"t{i:03}" for i in rng.permutation(200)]
    above = [sum(count[j] >= count[i] and rare[j] <= rare[i] and names[j] < names[i] for j in range(200)) for i in range(200)]
    assert sorted(divergence.skyband(count, rare, names, 4)) == [i for i in range(200) if above[i] < 4]
