"""The configurable cleaning run against the individual jobs it is made of."""

from __future__ import annotations

import os

import pytest
from fedipost.functions import text as T
from fedipost.plans import language
from fedipost.plans.pipeline import CleanOptions, Resources, RunConfig, preprocess, run_csv

KEY = ["export_file", "line_no"]


def by_key(df, col):
    return {(r["export_file"], r["line_no"]): r[col] for r in df.collect()}


@pytest.fixture(scope="module")
def setup(spark, small):
    return (spark.read.parquet(f"{small}/post_exports.parquet"), Resources.from_tables(spark, small),
            language.fitted_profiles(spark, small))


def test_drop_mode_with_labels_equals_the_labelled_job(spark, small, setup):
    posts, res, profiles = setup
    cfg = RunConfig(lang_mode="drop", extract_tags=True, stance_model="stance-model-a")
    out = preprocess(posts, cfg, res, profiles, stance_replies=spark.read.parquet(f"{small}/stance_replies.parquet"))
    want = language.preprocess_posts_labelled(spark, small)
    assert out.columns == want.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_translate_mode_keeps_every_row(spark, small, setup):
    posts, res, profiles = setup
    cfg = RunConfig(lang_mode="translate", keep_original=True)
    out = preprocess(posts, cfg, res, profiles,
                     translation_replies=spark.read.parquet(f"{small}/translation_replies.parquet"))
    want = language.preprocess_posts_translate(spark, small)
    assert out.count() == posts.count()
    assert by_key(out, "final_text") == by_key(want, "final_text")


def test_limit_applies_after_language_handling(spark, small, setup):
    posts, res, profiles = setup
    out = preprocess(posts, RunConfig(lang_mode="drop", limit=7), res, profiles)
    want = language.preprocess_posts(spark, small, n=7)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert preprocess(posts, RunConfig(lang_mode="keep", limit=0), res).count() == posts.count()
    with pytest.raises(ValueError):
        preprocess(posts, RunConfig(lang_mode="keep", limit=-1), res)


def test_keep_mode_with_pattern_steps_equals_the_column_chain(spark, small, setup):
    posts, res, _ = setup
    opts = CleanOptions(remove_artifacts=True, remove_urls=True, remove_html_tags=True, remove_social_tags=True,
                        remove_numbers=True, remove_punctuation=True, normalize_whitespace=True,
                        remove_stopwords=True)
    out = preprocess(posts, RunConfig(lang_mode="keep", options=opts), res)
    words = [r[0] for r in res.stop_words.collect()]
    want = posts.select(*KEY, T.clean_patterns("sentiment_text", words).alias("final_text"))
    assert by_key(out, "final_text") == by_key(want, "final_text")
    assert out.columns == posts.columns + ["final_text"]


def test_run_csv_round_trip(spark, small, scratch, setup):
    from _csv_helpers import write_exports

    posts, res, profiles = setup
    root = os.path.join(scratch, "in")
    write_exports(posts, root)
    result = run_csv(spark, root, os.path.join(scratch, "out"), RunConfig(lang_mode="drop", extract_tags=True),
                     res, profiles)
    want = language.preprocess_posts(spark, small)
    assert result.count() == want.count()
    assert set(result.columns) == set(want.columns) | {"subject_tag"}
