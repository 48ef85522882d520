"""Property checks on random text: idempotent steps, results independent of partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fedipost.functions import text as T

# Random text drawn from letters, digits of two scripts, spaces of several kinds,
# markup characters and emoji, made up for the test.
ALPHABET = st.sampled_from(list("aZé߀ 1۲\t\n\r 　<>@#_-'’.,:!&;quotRE") + ["🔥", "👍🏽", "x²"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=40).map("".join), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_idempotent_steps(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    words = ["the", "a", "quot"]
    for fn in (T.remove_numbers, T.remove_punctuation, T.normalize_whitespace, T.remove_urls,
               T.remove_social_tags, lambda c: T.remove_stopwords(c, words), T.lowercase):
        once = [r[0] for r in df.select(fn("t")).collect()]
        twice = [r[0] for r in df.select(fn(fn("t"))).collect()]
        assert once == twice


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_results_do_not_depend_on_partitioning(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, t string")
    a = dict(df.select("k", T.clean_patterns("t", ["the"])).collect())
    b = dict(df.repartition(7).select("k", T.clean_patterns("t", ["the"])).collect())
    assert a == b
    assert all(v is None or v == v.strip() for v in a.values())
