"""Hand-derived cases for the cleaning expressions, including null and empty text."""

from __future__ import annotations

import pytest
from _frames import one_col
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T

def CHAIN(c):
    """The pattern steps from artifacts to whitespace, without lower-casing."""
    return T.normalize_whitespace(
        T.remove_punctuation(T.remove_numbers(T.remove_social_tags(T.remove_html_tags(T.remove_urls(
            T.remove_artifacts(c))))))
    )

CASES = [
    (T.strip_markup, "<p>one</p><p>two &amp; 3</p>", "onetwo &amp; 3"),
    (T.strip_markup, "a<b\nc>d", "ad"),
    (T.strip_markup, "a<>b", "a<>b"),
    (T.strip_markup, "1 < 2 <b>x", "1 < 2 x"),
    (T.remove_artifacts, "RE: &quot;hi&quot;", " hi"),
    (T.remove_artifacts, "Quote more: here", "e mo here"),
    (T.remove_artifacts, ":fire:", ":fi"),
    (T.remove_artifacts, "ququotot", "quot"),
    (T.remove_urls, "see https://a.example/x, ok", "see  ok"),
    (T.remove_urls, "HTTP://A.EXAMPLE", "HTTP://A.EXAMPLE"),
    (T.remove_urls, "awww.so cute", "a cute"),
    (T.remove_urls, "http://a b", " b"),
    (T.remove_html_tags, "a<b\nc>d", "a<b\nc>d"),
    (T.remove_html_tags, "a<b\rc>d", "ad"),
    (T.remove_html_tags, "a<>b", "ab"),
    (T.remove_html_tags, "1 < 2 <b>x", "1 x"),
    (T.remove_social_tags, "@zoë@host.example #été hi", ".example  hi"),
    (T.remove_social_tags, "me@mail.example", "me.example"),
    (T.remove_numbers, "F-16 ۱۲۳ x² 3.5", "F-  x² ."),
    (T.remove_punctuation, "don't anti-war a_b café 🔥", "dont antiwar a_b café "),
    (T.remove_punctuation, "café", "cafe"),
    (T.normalize_whitespace, "\t a \n b ", "a b"),
    (T.normalize_whitespace, " 　 ", ""),
    (T.flatten_newlines, "x" + " " * 30, "x"),
    (T.flatten_newlines, " a\rb\nc ", "a\rb c"),
    (lambda c: T.remove_html_tags(T.remove_urls(c)), '<a href="https://a.example">link</a> end', '<a href=" end'),
    (CHAIN, "RE: <b>Drones</b> hit 3 sites! @bob #news https://t.example/x", "Drones hit sites"),
    (CHAIN, "don&#39;t &amp; won&#39;t", "dont amp wont"),
    (CHAIN, ":fire::rocket:", "firocket"),
    (CHAIN, "#only @tags 123", ""),
    (T.lowercase, "NA", "na"),
    (T.lowercase, "ΟΔΟΣ", "οδος"),
]


@pytest.mark.parametrize("fn,text,expected", CASES)
def test_text_cases(spark, fn, text, expected):
    got = one_col(spark, [text]).select(fn(F.col("t")).alias("r")).first()["r"]
    assert got == expected


@pytest.mark.parametrize("fn", [f for f, _, _ in CASES[:25]] + [T.lowercase])
def test_null_stays_null_and_empty_stays_empty(spark, fn):
    rows = one_col(spark, [None, ""]).select(fn(F.col("t")).alias("r")).collect()
    assert rows[0]["r"] is None
    assert rows[1]["r"] == ""


def test_stopwords_keep_order_case_and_punctuation(spark):
    df = one_col(spark, ["The War the, War", "", None, "the THE"])
    got = [r["r"] for r in df.select(T.remove_stopwords("t", ["the"]).alias("r")).collect()]
    assert got == ["War the, War", "", None, ""]


def test_idempotent_steps(spark):
    texts = ["a  b\t\tc", "x² ۱۲ 3", "@a #b c", "don't!!", "  a the b  "]
    df = one_col(spark, texts)
    for fn in (T.remove_numbers, T.remove_punctuation, T.normalize_whitespace, T.remove_social_tags, T.remove_urls):
        once = [r[0] for r in df.select(fn("t")).collect()]
        twice = [r[0] for r in df.select(fn(fn("t"))).collect()]
        assert once == twice


def test_subject_tags(spark):
    df = one_col(spark, ["missile near the rally", "literally", "DRONES", "", None, "peace"])
    got = [r[0] for r in df.select(L.subject_tag("t")).collect()]
    assert got == ["Protest/Activism", "Protest/Activism", "Military Action", "General Conflict", None,
                   "General Conflict"]


def test_normalize_stance(spark):
    df = one_col(spark, ['{"label": "ANTI-IRAN"}', "not Pro-Iran, Neutral", "neutrality", "Pro Iran", "", None])
    got = [r[0] for r in df.select(L.normalize_stance("t")).collect()]
    assert got == ["Anti-Iran", "Pro-Iran", "Neutral", "Unknown", "Unknown", None]


def test_stance_request_uses_first_500_characters(spark):
    text = "é" * 501
    df = one_col(spark, [text, text[:500]])
    keys = [r[0] for r in df.select(L.stance_request_key("t")).collect()]
    assert keys[0] == keys[1]
    req = df.select(L.stance_request_text("t")).first()[0]
    assert req.endswith("Post: " + "é" * 500)
    import hashlib

    assert keys[0] == hashlib.sha256(("stance-model-a\n" + "é" * 500).encode()).hexdigest()
