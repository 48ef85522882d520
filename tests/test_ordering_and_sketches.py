"""Distributed positions against a single-task window, and sketch estimates against exact counts."""

from __future__ import annotations

import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from fedipost.operators.collection import timeline_order
from fedipost.operators.ordering import with_global_position
from fedipost.plans import sketches, timelines


def test_global_position_matches_row_number(spark, small):
    s = spark.read.parquet(f"{small}/statuses.parquet").select("id", "fetched_at").distinct()
    got = with_global_position(s.repartition(5), timeline_order(), "p")
    want = s.withColumn("p", F.row_number().over(Window.orderBy(*timeline_order())))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_collect_by_pages_agrees_with_collect_timeline(spark, small):
    a = [(r["post_id"], r["sentiment_text"]) for r in timelines.collect_by_pages(spark, small).orderBy("raw_position").collect()]
    b = [(r["post_id"], r["sentiment_text"]) for r in timelines.collect_timeline(spark, small).orderBy("position").collect()]
    assert a == b


def test_length_quantiles_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    from fedipost.operators.collection import stripped_length

    s = spark.read.parquet(f"{base}/statuses.parquet").where("content IS NOT NULL")
    lengths = {}
    for r in s.select("hashtag", stripped_length("content").alias("n")).collect():
        lengths.setdefault(r["hashtag"], []).append(r["n"])
    for r in sketches.approx_length_quantiles(spark, base).collect():
        xs = sorted(lengths[r["hashtag"]])
        n = len(xs)
        assert r["rows"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_authors_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.1"
    got = {r["day"]: r["authors"] for r in sketches.approx_distinct_authors(spark, base).collect()}
    from fedipost.operators.statuses import parse_instant, utc_date

    s = spark.read.parquet(f"{base}/statuses.parquet")
    exact = {r["day"]: r["n"] for r in s.select(F.col("account.id").alias("a"), utc_date(parse_instant("created_at")).alias("day"))
             .where("a IS NOT NULL AND day IS NOT NULL").groupBy("day").agg(F.count_distinct("a").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


def test_small_caps_match_a_single_window(spark, small):
    from fedipost.operators import collection as C

    s = spark.read.parquet(f"{small}/statuses.parquet")
    for n in (1, 7, 40):
        got = sorted(map(tuple, C.cap_posts(s, n).select("instance", "hashtag", "rank", "id").collect()))
        kept = C.filter_min_length(s)
        w = Window.partitionBy("instance", "hashtag").orderBy(*timeline_order())
        want = sorted(map(tuple, kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                          .select("instance", "hashtag", "rank", "id").collect()))
        assert got == want
        posts = C.collect_timeline(s, cap=n).orderBy("position").collect()
        assert [p["position"] for p in posts] == list(range(1, len(posts) + 1))


def test_resume_completes_the_collection(spark, small):
    from fedipost.operators import collection as C

    s = spark.read.parquet(f"{small}/statuses.parquet")
    cap = 25
    full = [r["post_id"] for r in C.collect_timeline(s, cap=cap).orderBy("position").collect()]
    raw = C.select_timeline(s).orderBy(*timeline_order()).select("id", "content").collect()
    p = 20
    kept = sum(1 for r in raw[:p] if r["content"] is not None and len(re.sub("<[^<]+?>", "", r["content"])) > 30)
    rest = C.resume_collection(s, raw[p - 1]["id"], min(kept, cap), cap=cap).orderBy("position").collect()
    assert [r["position"] for r in rest] == list(range(min(kept, cap) + 1, min(kept, cap) + len(rest) + 1))
    assert full[:min(kept, cap)] + [r["post_id"] for r in rest] == full


def test_collect_by_pages_stops_at_the_first_full_page(spark, small):
    from fedipost.operators import collection as C

    s = spark.read.parquet(f"{small}/statuses.parquet")
    raw = C.select_timeline(s).orderBy(*timeline_order()).select("id", "content").collect()
    kept_flags = [r["content"] is not None and len(re.sub("<[^<]+?>", "", r["content"])) > 30 for r in raw]
    for cap, size in ((3, 5), (37, 4), (10_000, 50)):
        posts, pages = C.collect_by_pages(s, cap=cap, page_size=size)
        got = [(r["raw_position"], r["page_no"], r["cursor_after"]) for r in posts.orderBy("raw_position").collect()]
        want, seen = [], 0
        for i, k in enumerate(kept_flags):
            if k and seen < cap:
                seen += 1
                page = i // size + 1
                want.append((i + 1, page, raw[min(page * size, len(raw)) - 1]["id"]))
        assert got == want
        last = want[-1][1] if want else 0
        assert [r["page_no"] for r in pages.orderBy("page_no").collect()] == list(range(1, last + 1))


def test_top_hashtags_estimates_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.1"
    s = spark.read.parquet(f"{base}/statuses.parquet")
    n = s.count()
    exact = {r[0]: r[1] for r in s.select(F.explode(F.array_distinct(F.transform("tags", lambda t: F.lower(t))))
                                          .alias("tag")).where("tag IS NOT NULL").groupBy("tag").count().collect()}
    got = sketches.approx_top_hashtags(spark, base).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and len(got) <= 10
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    returned = {r["tag"] for r in got}
    for r in got:
        assert abs(r["estimate"] - exact[r["tag"]]) <= 0.01 * n
        assert exact[r["tag"]] >= tenth - 0.02 * n
    for tag, c in exact.items():
        if c > tenth + 0.02 * n:
            assert tag in returned
