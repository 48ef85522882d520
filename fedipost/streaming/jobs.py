"""Structured Streaming jobs: continuous collection, cleaning, counting and deduplication.

Each job reads a folder of arriving files as a stream, keeps its progress in
a checkpoint folder (so a restart resumes where it stopped, with no row lost
or repeated) and writes to a sink the batch jobs can read.  ``run_available``
processes whatever has arrived and stops, which is how these jobs are
scheduled and tested; the same queries run unchanged with a processing-time
trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T
from fedipost.operators import collection as C
from fedipost.operators.statuses import parse_instant
from fedipost.session import path_exists

WATERMARK = "30 days"


def stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet", files_per_batch: int | None = None):
    """A stream over the files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def run_available(query_writer, checkpoint: str) -> None:
    """Start a stream writer on what has arrived, wait until it is processed, and stop."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def collected_posts(statuses: DataFrame, instance: str = C.DEFAULT_INSTANCE, hashtag: str = C.DEFAULT_HASHTAG,
                    threshold: int = C.MIN_LENGTH) -> DataFrame:
    """Stateless collection of one timeline: every arrived row that passes the length filter."""
    kept = C.filter_min_length(C.select_timeline(statuses, instance, hashtag), threshold)
    return kept.select(
        F.col("id").alias("post_id"),
        "fetched_at",
        "created_at",
        F.col("account.username").alias("username"),
        C.collected_text("content").alias("sentiment_text"),
        "url",
    )


def collect_timeline_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, schema,
                            files_per_batch: int | None = None, **timeline) -> None:
    """Append the posts of one timeline to the ``sink`` table as status pages arrive."""
    posts = collected_posts(stream_files(spark, source, schema, files_per_batch=files_per_batch), **timeline)
    run_available(posts.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def cleaned_posts(posts: DataFrame, stop_words: list[str]) -> DataFrame:
    """Topic label and pattern-cleaned text of each exported post (stateless)."""
    return posts.select(
        "export_file",
        "line_no",
        L.subject_tag("sentiment_text").alias("subject_tag"),
        T.clean_patterns("sentiment_text", stop_words).alias("final_text"),
    )


def clean_posts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, schema,
                       stop_words: list[str], files_per_batch: int | None = None) -> None:
    """Clean and tag exported posts as they arrive; each row reaches the sink once."""
    out = cleaned_posts(stream_files(spark, source, schema, files_per_batch=files_per_batch), stop_words)
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)


def topic_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, schema,
                        files_per_batch: int | None = None) -> None:
    """Running post counts per topic; the full counts are written after every micro-batch.

    Each batch's counts go to ``sink/batch=<id>``, so a replayed batch
    rewrites its own folder and readers take the newest complete one.
    """
    posts = stream_files(spark, source, schema, files_per_batch=files_per_batch)
    counts = posts.where(F.col("sentiment_text").isNotNull()).groupBy(
        L.subject_tag("sentiment_text").alias("subject_tag")
    ).agg(F.count(F.lit(1)).alias("posts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts written by the newest micro-batch of ``topic_counts_stream``."""
    allc = spark.read.parquet(sink)
    newest = allc.agg(F.max("batch").alias("batch"))
    return allc.join(newest, "batch").select("subject_tag", "posts")


def dedupe_statuses_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, schema,
                           files_per_batch: int | None = None) -> None:
    """Pass on each status id once, at its first arrival; re-fetches and repeats are dropped.

    Each micro-batch keeps the earliest copy of every id it holds (a partial
    aggregation, so a hot id collapses on every mapper), then drops ids the
    sink already passed on within the last 30 days of fetched_at: the sink
    itself is the remembered state, bounded by that window.  A batch writes
    to ``sink/batch=<id>``, so a replayed batch replaces its own output.
    """
    statuses = stream_files(spark, source, schema, files_per_batch=files_per_batch)
    rows = statuses.select("id", "hashtag", "fetched_at", "content")

    def publish(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("id").agg(
            F.min(F.struct("fetched_at", "hashtag", "content")).alias("f")
        ).select("id", "f.hashtag", "f.fetched_at", "f.content")
        if path_exists(spark, sink):
            seen = spark.read.parquet(sink).where(F.col("batch") < batch_id)
            horizon = batch.agg(F.min("fetched_at")).first()[0]
            if horizon is not None:
                seen = seen.where(F.col("fetched_at") >= F.lit(horizon) - F.expr(f"INTERVAL {WATERMARK}"))
            firsts = firsts.join(seen.select("id"), "id", "left_anti")
        firsts.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    run_available(rows.writeStream.outputMode("append").foreachBatch(publish), checkpoint)


def hourly_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, schema,
                         files_per_batch: int | None = None) -> None:
    """Statuses and distinct ids per UTC hour of posting and timeline, from a late-arriving stream.

    Rows with an invalid created_at are skipped.  Windows accept late rows
    until the watermark (largest created_at seen minus 30 days) passes their
    end and are written once, when final.  Rows whose hashtag is null serve
    only to advance event time (a heartbeat) and are counted nowhere.
    """
    statuses = stream_files(spark, source, schema, files_per_batch=files_per_batch)
    timed = statuses.select("id", "hashtag", parse_instant("created_at").alias("created_ts")).where(
        F.col("created_ts").isNotNull()
    ).withWatermark("created_ts", WATERMARK)
    per_id = timed.groupBy(F.window("created_ts", "1 hour").alias("w"), "hashtag", "id").agg(
        F.count(F.lit(1)).alias("n")
    )

    # A window's (hashtag, id) groups are all released in the batch in which
    # the watermark passes its end, so each released batch holds whole windows.
    def publish(batch: DataFrame, batch_id: int) -> None:
        windows = batch.where(F.col("hashtag").isNotNull()).groupBy("w", "hashtag").agg(
            F.sum("n").cast("bigint").alias("statuses"), F.count(F.lit(1)).alias("distinct_ids")
        )
        windows.select(F.col("w.start").alias("window_start"), "hashtag", "statuses", "distinct_ids").write.mode(
            "overwrite"
        ).parquet(f"{sink}/batch={batch_id:012d}")

    run_available(per_id.writeStream.outputMode("append").foreachBatch(publish), checkpoint)
