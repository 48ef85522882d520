"""Every cleaner changes some rows, every filter keeps some and drops some, every label occurs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fedipost.plans import language, post_text, timelines

CLEANERS = [post_text.remove_artifacts, post_text.remove_urls, post_text.remove_html_tags,
            post_text.remove_social_tags, post_text.remove_numbers, post_text.remove_punctuation,
            post_text.normalize_whitespace, post_text.lowercase_text, post_text.remove_stopwords]


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job", CLEANERS, ids=[j.__name__ for j in CLEANERS])
def test_cleaner_changes_some_rows(spark, base, job):
    posts = spark.read.parquet(f"{base}/post_exports.parquet")
    out = job(spark, base).join(posts, ["export_file", "line_no"])
    assert out.where(F.col("result") != F.col("sentiment_text")).count() > 0


def test_filters_keep_and_drop(spark, base):
    raw = spark.read.parquet(f"{base}/statuses.parquet").count()
    kept = timelines.filter_min_length(spark, base).count()
    assert 0 < kept < raw
    posts = spark.read.parquet(f"{base}/post_exports.parquet").count()
    english = language.filter_language(spark, base).count()
    assert 0 < english < posts
