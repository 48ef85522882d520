"""Jobs that go on after a stop or a crash lose no rows."""

from __future__ import annotations

import os

import pytest

from fedipost.operators import collection as C
from fedipost.operators.spelling import apply_spelling, word_tokens
from fedipost.operators.statuses import merge_status_edits, upsert_statuses
from fedipost.plans.io import continue_collection, write_result
from fedipost.session import table
from fedipost.sources.statuses import read_statuses, write_statuses


def test_two_steps_collect_what_one_does(spark, small, scratch):
    statuses = table(spark, small, "statuses")
    store = f"{scratch}/posts"
    for cap in (10, 33):
        continue_collection(statuses, store, cap=cap, page_size=7)
    got = [r["sentiment_text"] for r in spark.read.parquet(store).orderBy("position").collect()]
    want = [r["sentiment_text"] for r in C.collect_timeline(statuses, cap=33).orderBy("position").collect()]
    assert got == want


def test_half_written_batch_is_written_again(spark, small, scratch):
    statuses = table(spark, small, "statuses")
    store = f"{scratch}/log"
    statuses.limit(3).write.parquet(f"{store}/batch=b1/try=crashed")
    os.remove(f"{store}/batch=b1/try=crashed/_SUCCESS")
    got = upsert_statuses(store, statuses, "b1")
    assert got.count() == merge_status_edits(statuses).count()


def test_lines_read_as_pages_are_refused(spark, small, scratch):
    write_statuses(table(spark, small, "statuses").limit(50).coalesce(1), f"{scratch}/lines")
    with pytest.raises(ValueError, match="pages=False"):
        read_statuses(spark, f"{scratch}/lines", pages=True)


def test_result_csv_quotes_edge_spaces_and_keeps_order(spark, scratch):
    rows = [("f", i, t) for i, t in enumerate([" a", 'b"c', "x\ny", "d ", "plain"])]
    df = spark.createDataFrame(rows, "export_file string, line_no long, text string").repartition(4)
    back = write_result(df, f"{scratch}/csv")
    assert [tuple(r) for r in back.orderBy("line_no").collect()] == rows
    parts = sorted(p for p in os.listdir(f"{scratch}/csv") if p.startswith("part-"))
    lines = "".join(open(f"{scratch}/csv/{p}").read() for p in parts).replace("export_file,line_no,text\n", "")
    assert lines == 'f,0," a"\nf,1,"b""c"\nf,2,"x\ny"\nf,3,"d "\nf,4,plain\n'


def test_words_with_any_digit_are_kept(spark):
    terms = spark.createDataFrame([("i", 9), ("in", 5)], "term string, frequency long")
    posts = spark.createDataFrame([(1, "x² ½ in")], "k long, t string")
    words = [r["word"] for r in apply_spelling(word_tokens(posts, ["k"], "t"), terms).orderBy("pos").collect()]
    assert words == ["x²", "½", "in"]
