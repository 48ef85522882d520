"""Plan shapes: no cross joins, no Python in the text jobs, scans read only the needed columns."""

from __future__ import annotations

from collections import Counter

import pytest

from fedipost.operators.language import detect_language
from fedipost.plans import corpus, io, post_text, spelling, timelines, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, small):
    text = plan(post_text.subject_tags(spark, small))
    assert "ReadSchema: struct<export_file:string,line_no:bigint,sentiment_text:string>" in text


def test_timeline_filter_is_pushed_to_the_scan(spark, small):
    df = timelines.select_timeline(spark, small)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(instance), IsNotNull(hashtag)]" in text


def test_stop_words_by_join_equals_inline(spark, small):
    posts = spark.read.parquet(f"{small}/post_exports.parquet")
    sw = spark.read.parquet(f"{small}/stop_words.parquet")
    a = {(r[0], r[1]): r[2] for r in post_text.remove_stopwords(spark, small).collect()}
    b = {(r[0], r[1]): r[2] for r in post_text.remove_stopwords_by_join(posts, ["export_file", "line_no"],
                                                                        "sentiment_text", sw).collect()}
    assert a == b


def test_timeline_folders_are_pruned(spark, small, scratch):
    from fedipost.operators.collection import select_timeline
    from fedipost.sources.statuses import read_statuses, write_statuses

    path = f"{scratch}/pages"
    write_statuses(spark.read.parquet(f"{small}/statuses.parquet"), path, by_timeline=True)
    df = select_timeline(read_statuses(spark, path), "Social.Example", "#GulfCrisis")
    text = plan(df)
    assert "PartitionFilters: [" in text and "lower(instance" in text
    assert df.select("instance", "hashtag").distinct().collect() == [("social.example", "gulfcrisis")]


def test_status_upsert_is_idempotent(spark, small, scratch):
    from fedipost.operators.statuses import merge_status_edits, upsert_statuses

    s = spark.read.parquet(f"{small}/statuses.parquet")
    first, second = s.where("fetched_at < '2026-03-01'"), s.where("fetched_at >= '2026-03-01'")
    store = f"{scratch}/status-log"
    upsert_statuses(store, second, "b2")
    upsert_statuses(store, first, "b1")
    again = upsert_statuses(store, first, "b1")
    got = sorted(map(tuple, again.collect()), key=str)
    want = sorted(map(tuple, merge_status_edits(s).collect()), key=str)
    assert got == want


STOP_WORD_JOBS = [
    post_text.remove_stopwords,
    post_text.clean_text_patterns,
    corpus.corpus_term_counts,
    corpus.top_terms_by_topic,
    corpus.topic_summary,
    io.collect_and_clean,
]


@pytest.mark.parametrize("job", STOP_WORD_JOBS, ids=[j.__name__ for j in STOP_WORD_JOBS])
def test_stop_word_lists_of_any_size_give_the_same_rows(spark, odd, monkeypatch, job):
    from fedipost import session

    inline = Counter(map(tuple, job(spark, odd).collect()))
    monkeypatch.setattr(session, "MAX_LITERAL_ROWS", 10)
    assert inline and Counter(map(tuple, job(spark, odd).collect())) == inline


def test_one_timeline_is_cut_before_it_is_merged(spark, small):
    text = plan(timelines.collect_timeline(spark, small))
    assert "TakeOrderedAndProject" in text and "hashpartitioning" not in text


def test_merged_words_are_computed_once(spark, small):
    assert "Window" not in plan(spelling.fix_word_boundaries(spark, small))


def test_language_join_keeps_one_row_per_trigram(spark):
    profiles = spark.createDataFrame([("en", "abc"), ("fr", "abc")], "lang string, gram string").selectExpr("*", "-1L AS log_prob", "-2L AS unseen_log_prob")
    found = detect_language(spark.createDataFrame([(1, "abc")], "id int, text string"), profiles, ["id"], "text")
    assert "partial_sum(d_1#" in plan(found)  # a column for each language, not a row
    assert [tuple(r) for r in found.collect()] == [(1, "en")]
