"""Row limits and timeline pages against plain sorting."""

from __future__ import annotations

import pytest

from fedipost.operators import collection as C
from fedipost.plans import corpus, language


@pytest.mark.parametrize("n", [None, 0, 7, 10**9])
def test_limit_rows_keeps_the_first_in_file_order(spark, small, n):
    posts = [tuple(r) for r in spark.read.parquet(f"{small}/post_exports.parquet").collect()]
    key = [spark.read.parquet(f"{small}/post_exports.parquet").columns.index(c) for c in corpus.POST_KEY]
    want = sorted(posts, key=lambda r: [r[i] for i in key])[: n or None]
    got = sorted(map(tuple, corpus.limit_rows(spark, small, n).collect()), key=lambda r: [r[i] for i in key])
    assert got == want


def test_negative_limits_are_refused(spark, small):
    with pytest.raises(ValueError, match="negative"):
        corpus.limit_rows(spark, small, -1)
    with pytest.raises(ValueError, match="negative"):
        language.preprocess_posts(spark, small, -1)


def test_pages_follow_each_other(spark):
    # Statuses made up for the test; ids sort as numbers, not as text.
    rows = [("a.example", "News", str(i), f"text {i}") for i in range(1, 24)] + [("b.example", "news", "99", "other")]
    statuses = spark.createDataFrame(rows, "instance string, hashtag string, id string, content string")
    statuses = statuses.selectExpr("*", "timestamp '2026-03-01 12:00:00' AS fetched_at")
    cursor, seen = None, []
    while page := C.timeline_page(statuses, "A.example", "#news", cursor, 10).orderBy("page_position").collect():
        assert [r["page_position"] for r in page] == list(range(1, len(page) + 1))
        assert {r["next_cursor"] for r in page} == {page[-1]["id"]}
        seen += [r["id"] for r in page]
        cursor = page[-1]["next_cursor"]
    assert seen == [str(i) for i in range(23, 0, -1)]
