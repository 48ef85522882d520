"""Repeated strings against a plain search over all positions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from fedipost.llm import repeats

PASSAGE = "".join(chr(97 + i * i % 23) for i in range(90))
TEXTS = [
    None, "", "short", "x" + PASSAGE + "y", PASSAGE, PASSAGE, "é" * 60 + PASSAGE[:70], "ab" * 100, "a" * 150,
    " ".join(f"w{i}" for i in range(300)), "q" + PASSAGE[30:] + " ".join(f"w{i}" for i in range(40, 90)), PASSAGE[20:75] * 3,
]


def expected(rows, length, keep_first):
    """What is left of each text, by comparing the strings at all positions."""
    rows = sorted((i, (t or "").encode()) for i, t in rows)
    places = defaultdict(list)
    for i, t in rows:
        for s in range(len(t) - length + 1):
            places[t[s : s + length]].append((i, s))
    out = {}
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - length + 1):
            same = places[t[s : s + length]]
            if len(same) > 1 and not (keep_first and same[0] == (i, s)):
                gone[s : s + length] = True
        out[i] = (len(t), int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_match_all_positions(spark, monkeypatch, keep_first, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "TOGETHER", 5)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, body string, start long")
    got = repeats.remove_repeats(docs.repartition(3), 40, keep_first).collect()
    found = {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), bytes(r["kept"])) for r in got}
    assert len(got) == len(TEXTS) and found == expected(enumerate(TEXTS), 40, keep_first)


def test_long_texts_are_sampled_in_pieces(spark):
    rng = np.random.default_rng(4)
    long = "".join(map(chr, rng.integers(97, 123, repeats.BLOCK + 5000)))
    at = repeats.BLOCK - 700
    docs = spark.createDataFrame([(1, long), (2, "--" + long[at : at + 1000] + "--")], "doc_id long, text string")
    got = {r["doc_id"]: r["removed"] for r in repeats.remove_repeats(docs, keep_first=False).collect()}
    assert [tuple(r) for r in got[1]] == [(at, at + 1000)] and [tuple(r) for r in got[2]] == [(2, 1002)]


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).isEmpty()
    text = " ".join(f"n{i}" for i in range(90))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (4, text)], schema)
    got = repeats.remove_repeats(rows).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in got) == [(0, len(text)), (1, len(text)), (1, len(text)), (4, 0)]
    gone = repeats.remove_repeats(rows, keep_first=False).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"])) for r in gone) == [(0, len(text)), (1, 0), (1, 0), (4, 0)]
