"""Stored replies: resolution rules, idempotent storage and reruns that ask only for what is missing."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.operators import replies as R

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def stance_frame(spark, rows):
    return spark.createDataFrame(rows, "request_key string, model string, reply string, error string, replied_at timestamp")


def test_success_beats_later_failure_and_repeats_count_once(spark):
    rows = [
        ("k1", "m", "Anti-Iran", None, at(1)),
        ("k1", "m", None, "HTTP 429", at(5)),
        ("k1", "m", "Anti-Iran", None, at(1)),
        ("k2", "m", None, "HTTP 429", at(1)),
        ("k2", "m", None, "timeout", at(2)),
        ("k3", "m", None, "HTTP 429 Too Many", at(3)),
        ("k4", "m", "neutral-ish", None, at(1)),
        ("k4", "m", "Pro-Iran", None, at(1)),
    ]
    got = {r["request_key"]: r for r in R.resolve_stance(stance_frame(spark, rows)).collect()}
    assert got["k1"]["succeeded"] and got["k1"]["stance_category"] == "Anti-Iran" and got["k1"]["attempts"] == 2
    assert not got["k2"]["succeeded"] and got["k2"]["stance_category"] == "Unknown"
    assert got["k3"]["stance_category"] == "Retry_Needed"
    # Two successes at the same time: the smaller reply wins.
    assert got["k4"]["stance_category"] == "Pro-Iran"


def test_pending_then_rerun_asks_only_for_missing_and_failed(spark, scratch):
    # Post texts made up for the test.
    posts = spark.createDataFrame(
        [("f", 1, "protest at the embassy"), ("f", 2, "drones over the port"), ("f", 3, "protest at the embassy"),
         ("f", 4, None)],
        "export_file string, line_no bigint, sentiment_text string",
    )
    requests = posts.where("sentiment_text IS NOT NULL").select(
        L.stance_request_key("sentiment_text").alias("request_key"),
        L.stance_request_text("sentiment_text").alias("request_text"),
    )
    store = os.path.join(scratch, "stance-replies")

    def model_for(round_no: int):
        """A stub model: the first round hits a rate limit on one request."""

        def call(batch: pd.DataFrame) -> pd.DataFrame:
            out = []
            for key, text in zip(batch["request_key"], batch["request_text"]):
                failed = "drones" in text and round_no == 0
                out.append({"request_key": key, "model": L.DEFAULT_STANCE_MODEL,
                            "reply": None if failed else "Label: Neutral", "error": "HTTP 429" if failed else None,
                            "replied_at": pd.Timestamp("2026-03-01 12:00:00") + pd.Timedelta(minutes=round_no)})
            return pd.DataFrame(out)

        return call

    empty = stance_frame(spark, [])
    for round_no in range(2):
        stored = spark.read.parquet(store) if os.path.exists(store) else empty
        pending = R.pending_requests(requests, stored, "request_text").collect()
        todo = spark.createDataFrame([(p["request_key"], p["request_text"]) for p in pending],
                                     "request_key string, request_text string").coalesce(1)
        replies = R.call_service(todo, model_for(round_no),
                                 "request_key string, model string, reply string, error string, replied_at timestamp")
        new = R.append_new_replies(store, replies, R.STANCE_REPLY_COLUMNS)
        if round_no == 0:
            assert new == 2 and len(pending) == 2
        else:
            assert len(pending) == 1 and pending[0]["failed_attempts"] == 1 and new == 1
    labelled = {r["line_no"]: r["stance_category"]
                for r in R.label_stance(posts, spark.read.parquet(store)).collect()}
    assert labelled == {1: "Neutral", 2: "Neutral", 3: "Neutral", 4: None}
    # Storing the same replies again adds nothing.
    assert R.append_new_replies(store, spark.read.parquet(store), R.STANCE_REPLY_COLUMNS) == 0


def test_translation_round_sends_each_text_once(spark, scratch):
    # Post texts made up for the test.
    posts = spark.createDataFrame(
        [("hola mundo",), ("hola mundo",), ("bonjour",)], "sentiment_text string"
    ).select(L.text_key("sentiment_text").alias("request_key"), "sentiment_text")
    requests = posts.withColumnRenamed("sentiment_text", "source_text")
    store = os.path.join(scratch, "translations")

    def translate(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "request_key": batch["request_key"], "detected_source": "xx",
            "translated": batch["source_text"].str.upper(), "error": None,
            "replied_at": pd.Timestamp("2026-03-01 12:00:00"),
        })

    assert R.refresh_replies(requests, store, translate, "translation", 2) == 2
    assert R.refresh_replies(requests, store, translate, "translation", 2) == 0
    cache = {r["request_key"]: r["translated"] for r in R.resolve_translations(spark.read.parquet(store)).collect()}
    assert sorted(cache.values()) == ["BONJOUR", "HOLA MUNDO"]


def test_a_translation_without_text_is_a_failure(spark):
    # Replies made up for the test.
    rows = [("k1", "fr", "Hello", None, at(1)), ("k1", "fr", None, None, at(2)), ("k2", "fr", None, None, at(1)),
            ("k3", "fr", "", None, at(1)), ("k4", None, None, "HTTP 429", at(1))]
    got = R.translations(spark.createDataFrame(rows, R.TRANSLATION_REPLY_SCHEMA))
    assert {tuple(r) for r in got.collect()} == {("k1", "Hello"), ("k3", "")}


def test_rows_without_request_are_spread(spark):
    rows = spark.range(4000).selectExpr("id", "if(id < 100, concat('k', id), null) AS k")
    replies = spark.createDataFrame([("k1", "a"), ("k7", "b")], "request_key string, reply string")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = R.join_by_request(rows, replies, "k")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        found = {(r["id"], r["reply"]) for r in joined.where("reply IS NOT NULL").collect()}
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert found == {(1, "a"), (7, "b")} and sum(sizes) == 4000
    assert max(sizes) < 2 * 4000 / len(sizes)
