"""Stream jobs equal the batch results, and a restart from the checkpoint loses and repeats nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fedipost.operators import collection as C
from fedipost.plans.post_text import load_stop_words
from fedipost.streaming import jobs as J


def arrive(df, path, files):
    """Write ``df`` as ``files`` parquet files whose modification times follow fetched_at."""
    df.repartitionByRange(files, "fetched_at").sortWithinPartitions("fetched_at").write.parquet(path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    for i, p in enumerate(parts):
        os.utime(os.path.join(path, p), (1_700_000_000 + 10 * i,) * 2)
    return parts


def test_collect_stream_survives_restart(spark, small, scratch):
    statuses = spark.read.parquet(f"{small}/statuses.parquet")
    first, second = statuses.where("fetched_at < '2026-03-01'"), statuses.where("fetched_at >= '2026-03-01'")
    src, sink, ck = (os.path.join(scratch, n) for n in ("src", "sink", "ck"))
    arrive(first, src, 3)
    J.collect_timeline_stream(spark, src, sink, ck, statuses.schema, files_per_batch=1)
    before = spark.read.parquet(sink).count()
    arrive(second, os.path.join(scratch, "more"), 2)
    for p in os.listdir(os.path.join(scratch, "more")):
        if p.startswith("part-"):
            target = os.path.join(src, "later-" + p)
            os.rename(os.path.join(scratch, "more", p), target)
            os.utime(target, (1_800_000_000,) * 2)
    J.collect_timeline_stream(spark, src, sink, ck, statuses.schema, files_per_batch=1)
    got = sorted(map(tuple, spark.read.parquet(sink).select("post_id", "fetched_at", "sentiment_text").collect()))
    kept = C.filter_min_length(C.select_timeline(statuses))
    want = sorted(map(tuple, kept.select("id", "fetched_at", C.collected_text("content")).collect()))
    assert 0 < before < len(got)
    assert got == want


def test_clean_stream_equals_batch(spark, small, scratch):
    posts = spark.read.parquet(f"{small}/post_exports.parquet")
    src, sink, ck = (os.path.join(scratch, n) for n in ("src", "sink", "ck"))
    posts.repartition(4).write.parquet(src)
    words = load_stop_words(spark.read.parquet(f"{small}/stop_words.parquet"))
    J.clean_posts_stream(spark, src, sink, ck, posts.schema, words, files_per_batch=1)
    got = sorted(map(tuple, spark.read.parquet(sink).collect()), key=str)
    want = sorted(map(tuple, J.cleaned_posts(posts, words).collect()), key=str)
    assert got == want


def test_dedupe_stream_keeps_first_arrival(spark, small, scratch):
    statuses = spark.read.parquet(f"{small}/statuses.parquet")
    src, sink, ck = (os.path.join(scratch, n) for n in ("src", "sink", "ck"))
    arrive(statuses, src, 4)
    J.dedupe_statuses_stream(spark, src, sink, ck, statuses.schema, files_per_batch=1)
    got = spark.read.parquet(sink)
    assert got.count() == got.select("id").distinct().count() == statuses.select("id").distinct().count()
    firsts = statuses.groupBy("id").agg(F.min("fetched_at").alias("fetched_at"))
    assert got.join(firsts, ["id", "fetched_at"]).count() == got.count()
