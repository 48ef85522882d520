"""Spans of a timeline that no saved page covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fedipost.session import stored

TIMELINE = ["instance", "hashtag"]


def covered_spans(requests: DataFrame) -> DataFrame:
    """The ids each saved page covers: instance, hashtag, low, high.

    A page holds the newest statuses below its cursor, so nothing lies between its newest
    status and the cursor.  Failed and empty requests cover nothing.
    """
    saved = requests.where(F.col("error").isNull() & (F.col("oldest_id") <= F.col("newest_id")))
    high = F.greatest("newest_id", F.col("max_id") - 1)
    return saved.select(*TIMELINE, F.col("oldest_id").alias("low"), high.alias("high")).distinct()


def collection_gaps(requests: DataFrame) -> DataFrame:
    """Every gap between covered spans: the cursor to request, the id to stop at and the ids missing.

    The spans are sorted over all tasks, and each task finds the gaps within its own range
    by a running maximum.  What earlier ranges cover reaches it as one number per timeline,
    so a timeline with most of the pages is worked on by many tasks.
    """
    spans = covered_spans(requests).repartitionByRange(*TIMELINE, "low")
    spans = stored(spans.withColumn("range", F.spark_partition_id()), "covered-spans")
    reach = spans.groupBy(*TIMELINE, "range").agg(F.max("high").alias("reach"))
    earlier = Window.partitionBy(*TIMELINE).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = reach.select(*TIMELINE, "range", F.max("reach").over(earlier).alias("before"))
    within = Window.partitionBy(*TIMELINE, "range").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips nulls: the first span of a timeline has none before it.
    stop = F.greatest(F.max("high").over(within), "before")
    steps = spans.join(before, [*TIMELINE, "range"]).select(*TIMELINE, F.col("low").alias("request_cursor"), stop.alias("stop_id"))
    missing = F.col("request_cursor") - F.col("stop_id") - 1
    return steps.withColumn("missing_ids", missing).where("missing_ids > 0")
