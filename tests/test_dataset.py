"""The growing dataset: any order of arrivals, files that come again, late replies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fedipost.plans import language
from fedipost.plans.dataset import LabelledDataset, merged_posts, update_labelled_dataset
from fedipost.sources.keyed import KeyedTable

KEY = ["export_file", "line_no"]


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}


def as_rows(df):
    return sorted(map(str, df.collect()))


def test_any_order_of_arrivals_gives_the_same_dataset(spark, odd, scratch):
    posts, answers = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("post_exports", "stance_replies"))
    profiles, stop_words = language.fitted_profiles(spark, odd), spark.read.parquet(f"{odd}/stop_words.parquet")
    whole = update_labelled_dataset(spark, odd)
    dataset = LabelledDataset(spark, f"{scratch}/dataset", profiles, stop_words)
    late = F.pmod(F.xxhash64("export_file"), F.lit(2)) == 0
    dataset.add_replies(answers.where("replied_at > '2026-03-01'"))
    assert dataset.add_posts(posts.where(~late)) > 0
    waiting = dataset.pending().count()
    dataset.add_replies(answers)
    assert dataset.pending().count() <= waiting
    assert dataset.add_posts(posts) == posts.where(late).select("export_file").distinct().count()
    assert as_rows(dataset.rows()) == as_rows(whole)
    before = files(f"{scratch}/dataset")
    assert dataset.add_posts(posts) == 0 and dataset.add_replies(answers) == 0
    # A run that stopped before it noted its files merges them again.
    dataset.posts.merge(dataset._prepared(posts.where(late)), merged_posts)
    assert files(f"{scratch}/dataset") == before


def test_merges_rewrite_only_the_buckets_they_change(spark, scratch):
    cache = KeyedTable(spark, f"{scratch}/cache", "k string, n int", ("k",), 8)

    def largest(rows):
        return rows.groupBy("k").agg(F.max("n").alias("n"))

    assert cache.merge(spark.createDataFrame([], "k string, n int"), largest) == 0 and cache.rows().isEmpty()
    assert cache.merge(spark.createDataFrame([(str(i), i) for i in range(100)] + [(None, 1)], "k string, n int"), largest) == 8
    before = files(f"{scratch}/cache")
    assert cache.merge(spark.createDataFrame([("7", 3), ("8", 8)], "k string, n int"), largest) == 0
    assert files(f"{scratch}/cache") == before
    os.makedirs(f"{scratch}/cache/lists/999999999999-stopped")  # a merge that was cut off
    assert cache.merge(spark.createDataFrame([("7", 700)], "k string, n int"), largest) == 1
    assert {r["k"]: r["n"] for r in cache.rows().collect()} == {str(i): i for i in range(100)} | {"7": 700, None: 1}
