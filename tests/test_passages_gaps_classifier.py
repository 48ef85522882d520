"""Copied passages, collection gaps and learnt labels against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from fedipost.operators import classify as N
from fedipost.operators.gaps import collection_gaps
from fedipost.operators.passages import copied_messages, message_words
from fedipost.operators.statuses import merge_status_edits
from fedipost.plans import timelines

PAGES = "instance string, hashtag string, max_id long, newest_id long, oldest_id long, error string"


def plain_gaps(rows):
    """Uncovered ids between covered ones, id by id."""
    covered = defaultdict(set)
    for instance, tag, cursor, newest, oldest, error in rows:
        if error is None and newest is not None and oldest is not None and oldest <= newest:
            covered[instance, tag] |= set(range(oldest, max(newest, (cursor or 0) - 1) + 1))
    out = set()
    for key, ids in covered.items():
        ids = sorted(ids)
        out |= {(*key, b, a, b - a - 1) for a, b in zip(ids, ids[1:]) if b > a + 1}
    return out


def test_gaps_of_nested_joined_and_repeated_pages(spark):
    rows = [("a", "x", None, 90, 80, None), ("a", "x", 80, 79, 70, None), ("a", "x", 60, 55, 50, None), ("a", "x", 60, 55, 50, None),
            ("a", "x", 58, 54, 52, None), ("a", "x", 40, None, None, None), ("a", "x", 45, 44, 41, "HTTP 429"), ("a", "x", None, 20, 5, None),
            ("a", "x", 12, 10, 8, None), ("a", "y", None, 7, 7, None), ("b", "x", None, 3, 9, None), ("b", "x", 31, 2, 1, None), ("b", "x", None, 40, 33, None)]
    rows += [("c", "x", None, i * 7 % 997 + i % 5, i * 7 % 997, None) for i in range(150)]
    got = collection_gaps(spark.createDataFrame(rows * 2, PAGES).repartition(5)).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_gaps(rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_copied_messages_match_plain_python(spark, request, which):
    base = request.getfixturevalue(which)
    current = merge_status_edits(spark.read.parquet(f"{base}/statuses.parquet")).where("content IS NOT NULL AND account.id IS NOT NULL")
    found = defaultdict(list)
    for r in current.select("id", "account.id", "first_fetched_at", message_words("content").alias("w")).collect():
        for p in {" ".join(r["w"][i : i + 8]) for i in range(len(r["w"]) - 7)}:
            found[p].append((r[1], r[2]))
    want = {(p, len({a for a, _ in v}), len(v), min(t for _, t in v)) for p, v in found.items() if len({a for a, _ in v}) >= 3}
    assert want and {tuple(r) for r in timelines.copied_messages(spark, base).collect()} == want


def test_copied_messages_count_accounts_not_names(spark):
    text = "<p>one two three four five six seven eight</p>"
    rows = [("1", "a", text), ("2", "b", text.upper()), ("3", "b", text), ("4", "c", text + " <a>#tag</a> nine"), ("5", None, text), ("6", "d", None)]
    current = spark.createDataFrame(rows, "id string, a string, content string").select(
        "id", F.struct(F.col("a").alias("id"), F.lit("same").alias("username")).alias("account"), "content", F.timestamp_seconds(F.col("id").cast("long")).alias("first_fetched_at"))
    got = copied_messages(current).collect()
    assert [(r["passage"], r["accounts"], r["statuses"]) for r in got] == [("one two three four five six seven eight", 3, 4)]


def test_classifier_learns_words_and_is_stored(spark):
    # Texts made up for the test: two words tell the labels apart.
    rows = [(str(i), f"word{i % 7} {'good' if i % 3 else 'poor'} news", "up" if i % 3 else "down") for i in range(200)]
    model, report = N.fit(spark.createDataFrame(rows, "key string, text string, label string"))
    assert report.first()["accuracy"] == 1.0 > report.first()["majority_share"]
    later = spark.createDataFrame([(1, "Poor @you #tag!"), (2, "good"), (3, "other words"), (4, None)], "k int, text string")
    got = {r["k"]: r["label"] for r in N.classify(later, ["k"], "text", N.load(spark, model.path)).collect()}
    assert got == {1: "down", 2: "up", 3: "up", 4: "up"}
    empty, _ = N.fit(spark.createDataFrame([], "key string, text string, label string"))
    assert {r["label"] for r in N.classify(later, ["k"], "text", empty).collect()} == {None}
