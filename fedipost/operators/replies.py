"""Stored replies of the translation service and the stance model.

Service calls are never made inside a query.  Requests are keyed by a hash of
what is sent, replies are appended to a reply log keyed by that hash before
anything uses them, and every query resolves the log into one row per key:
a success wins over any failure, and failures stay retryable instead of
being stored as answers.  The resolution is an associative aggregate, so
merging the same replies again, in any batches or order, changes nothing.

Aggregations run in two partial steps (exact repeats first, then per key),
so a key with very many attempts is reduced on every mapper before it is
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedipost.functions import labels as L

TRANSLATION_REPLY_COLUMNS = ["request_key", "detected_source", "translated", "error", "replied_at"]
STANCE_REPLY_COLUMNS = ["request_key", "model", "reply", "error", "replied_at"]


def _newest_first(ts: Column | str) -> Column:
    return -F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def resolve_translations(replies: DataFrame) -> DataFrame:
    """One cache row per request_key from all stored translation attempts."""
    distinct = replies.select(*TRANSLATION_REPLY_COLUMNS).dropDuplicates()
    ok = F.col("error").isNull()
    agg = distinct.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(
            F.when(
                ok,
                F.struct(
                    _newest_first("replied_at").alias("k"),
                    F.col("translated"),
                    F.col("detected_source"),
                    F.col("replied_at"),
                ),
            )
        ).alias("win"),
        F.min(
            F.when(~ok, F.struct(_newest_first("replied_at").alias("k"), F.col("error"), F.col("replied_at")))
        ).alias("fail"),
    )
    succeeded = F.col("win").isNotNull()
    return agg.select(
        "request_key",
        succeeded.alias("succeeded"),
        F.col("win.translated").alias("translated"),
        F.col("win.detected_source").alias("detected_source"),
        F.when(succeeded, F.col("win.replied_at")).otherwise(F.col("fail.replied_at")).alias("replied_at"),
        "attempts",
        F.col("fail.error").alias("last_error"),
    )


def resolve_stance(replies: DataFrame) -> DataFrame:
    """One row per (request_key, model): stance of the latest success, else of the latest failure."""
    distinct = replies.select(*STANCE_REPLY_COLUMNS).dropDuplicates()
    ok = F.col("error").isNull()
    agg = distinct.groupBy("request_key", "model").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min(F.when(ok, F.struct(_newest_first("replied_at").alias("k"), F.col("reply")))).alias("win"),
        F.min(F.when(~ok, F.struct(_newest_first("replied_at").alias("k"), F.col("error")))).alias("fail"),
        F.max("replied_at").alias("last_replied_at"),
    )
    succeeded = F.col("win").isNotNull()
    return agg.select(
        "request_key",
        "model",
        "attempts",
        succeeded.alias("succeeded"),
        F.when(succeeded, L.normalize_stance(F.col("win.reply")))
        .otherwise(L.failure_stance(F.col("fail.error")))
        .alias("stance_category"),
        "last_replied_at",
        F.col("fail.error").alias("last_error"),
    )


def translations(replies: DataFrame) -> DataFrame:
    """request_key and translated: the latest translation of each text; a reply without text is a failure."""
    usable = replies.where(F.col("error").isNull() & F.col("translated").isNotNull())
    return resolve_translations(usable).select("request_key", "translated")


def join_by_request(rows: DataFrame, resolved: DataFrame, key_col: str) -> DataFrame:
    """``rows`` with the other columns of ``resolved``, which has one row per request_key.

    Rows without a key match nothing.  They get a filler from their own values to join on,
    so they are spread over all tasks instead of meeting in one.
    """
    values = [c for c, kind in rows.dtypes if "map<" not in kind]
    filler = F.concat(F.lit("no request "), F.xxhash64(*values).cast("string"))
    side = resolved.withColumnRenamed("request_key", "_request")
    return rows.join(side, F.coalesce(F.col(key_col), filler) == F.col("_request"), "left").drop("_request")


def label_stance(posts: DataFrame, replies: DataFrame, model: str = L.DEFAULT_STANCE_MODEL) -> DataFrame:
    """Posts with request_key and stance_category; null category while no reply is stored."""
    resolved = resolve_stance(replies.where(F.col("model") == model)).select(
        "request_key", "stance_category"
    )
    keyed = posts.withColumn("request_key", L.stance_request_key("sentiment_text", model))
    return join_by_request(keyed, resolved, "request_key")


def pending_requests(
    requests: DataFrame, replies: DataFrame, text_col: str, key_col: str = "request_key"
) -> DataFrame:
    """Distinct request keys with no successful reply, with attempt history.

    ``requests`` holds one row per post (``key_col``, ``text_col``); ``replies``
    holds the stored attempts (request_key, error, replied_at, ...).
    """
    per_key = requests.where(F.col(key_col).isNotNull()).groupBy(key_col).agg(
        F.first(text_col).alias(text_col), F.count(F.lit(1)).alias("posts")
    )
    history = replies.dropDuplicates().groupBy("request_key").agg(
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("failed_attempts"),
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("successes"),
        F.min(
            F.when(F.col("error").isNotNull(), F.struct(_newest_first("replied_at").alias("k"), F.col("error")))
        ).alias("fail"),
    )
    joined = per_key.join(history, per_key[key_col] == history["request_key"], "left")
    return joined.where(F.coalesce(F.col("successes"), F.lit(0)) == 0).select(
        per_key[key_col].alias("request_key"),
        F.col(text_col),
        "posts",
        F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"),
        F.col("fail.error").alias("last_error"),
    )


def error_kind(error: Column | str) -> Column:
    """Kind of a failed call: rate_limit, timeout, server (5xx) or other."""
    e = F.col(error) if isinstance(error, str) else error
    return (
        F.when(e.contains("429"), F.lit("rate_limit"))
        .when(F.lower(e).contains("timeout") | F.lower(e).contains("deadline"), F.lit("timeout"))
        .when(e.rlike(SERVER_ERROR), F.lit("server"))
        .otherwise(F.lit("other"))
    )


# A three-digit number from 500 to 599 not inside a longer number.
SERVER_ERROR = r"(^|[^0-9])5[0-9]{2}([^0-9]|$)"


def reply_error_summary(translation_replies: DataFrame, stance_replies: DataFrame) -> DataFrame:
    """Failed calls per service and kind, with the keys that never succeeded."""
    tr = translation_replies.select(*TRANSLATION_REPLY_COLUMNS).dropDuplicates().select(
        F.lit("translation").alias("service"), "request_key", "error"
    )
    st = stance_replies.select(*STANCE_REPLY_COLUMNS).dropDuplicates().select(
        F.col("model").alias("service"), "request_key", "error"
    )
    rows = tr.unionByName(st)
    ever_ok = (
        rows.where(F.col("error").isNull()).select("service", "request_key").distinct()
        .withColumn("ok", F.lit(True))
    )
    failed = rows.where(F.col("error").isNotNull()).withColumn("kind", error_kind("error"))
    joined = failed.join(ever_ok, ["service", "request_key"], "left")
    # Per key first, then per kind: two plain aggregations instead of distinct counts.
    per_key = joined.groupBy("service", "kind", "request_key").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("ok").isNull()).alias("never")
    )
    return per_key.groupBy("service", "kind").agg(
        F.sum("n").cast("bigint").alias("failures"),
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("never"), 1)).alias("keys_never_succeeded"),
    )


def append_new_replies(store_path: str, new_replies: DataFrame, columns: list[str]) -> int:
    """Append replies not yet in the reply log at ``store_path``; return how many were new.

    The incoming replies are first written to a staging folder and read back,
    so a service call whose task is retried is never repeated by a second
    evaluation.  Rows are then compared with the log on every column with
    null-safe equality, so storing the same replies twice adds nothing.
    """
    from fedipost.session import fresh_dir, path_exists

    spark = new_replies.sparkSession
    staging = fresh_dir(spark, "reply-staging")
    new_replies.select(*columns).write.parquet(staging)
    incoming = spark.read.parquet(staging).dropDuplicates()
    if path_exists(spark, store_path):
        existing = spark.read.parquet(store_path).select(*columns)
        cond = [incoming[c].eqNullSafe(existing[c]) for c in columns]
        incoming = incoming.join(existing, cond, "left_anti")
    fresh = fresh_dir(spark, "reply-new")
    incoming.write.parquet(fresh)
    added = spark.read.parquet(fresh)
    n = added.count()
    if n:
        added.write.mode("append").parquet(store_path)
    return n


BatchFn = Callable[[pd.DataFrame], pd.DataFrame]


def call_service(requests: DataFrame, batch_fn: BatchFn, schema: str) -> DataFrame:
    """Send pending requests through a caller's batch function, one Arrow batch at a time.

    ``batch_fn`` receives a pandas frame of request rows and returns reply
    rows matching ``schema``.  The number of partitions of ``requests``
    bounds how many calls run at once.  The result is nondeterministic, so
    write it to the reply log before joining it anywhere.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield batch_fn(b)

    return requests.mapInPandas(run, schema)


TRANSLATION_REPLY_SCHEMA = (
    "request_key string, detected_source string, translated string, error string, replied_at timestamp"
)
STANCE_REPLY_SCHEMA = "request_key string, model string, reply string, error string, replied_at timestamp"


def refresh_replies(
    requests: DataFrame,
    store_path: str,
    batch_fn: BatchFn,
    kind: str,
    max_parallel_calls: int = 8,
) -> int:
    """One service round: send only the keys without a stored success, store the replies first.

    ``requests`` holds one row per post with ``request_key`` and the request
    text (``source_text`` for translations, ``request_text`` for stance).
    Each distinct key is sent once; ``max_parallel_calls`` bounds how many
    batches run against the service at the same time.  Returns the number
    of new reply rows appended to the reply log at ``store_path``.
    """
    from fedipost.session import path_exists

    spark = requests.sparkSession
    if kind == "translation":
        schema, columns, text_col = TRANSLATION_REPLY_SCHEMA, TRANSLATION_REPLY_COLUMNS, "source_text"
    elif kind == "stance":
        schema, columns, text_col = STANCE_REPLY_SCHEMA, STANCE_REPLY_COLUMNS, "request_text"
    else:
        raise ValueError(f"unknown reply kind {kind!r}")
    if path_exists(spark, store_path):
        stored = spark.read.parquet(store_path).select(*columns)
    else:
        stored = spark.createDataFrame([], schema)
    pending = pending_requests(requests, stored, text_col).select("request_key", text_col)
    todo = pending.repartition(max_parallel_calls, "request_key")
    replies = call_service(todo, batch_fn, schema)
    return append_new_replies(store_path, replies, columns)
