"""Global row positions without gathering rows into one task.

The rows are range-partitioned and sorted by Spark, each partition's row
count is taken, and a partition's first position is the sum of the counts
before it.  Only one number per partition reaches the driver's plan (a tiny
broadcast table); the rows themselves never leave their partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fedipost.session import ensure_checkpoint_dir

# An ordered limit keeps room for all its rows in every task; larger ones number the rows instead.
MAX_ORDERED_LIMIT = 100_000


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based position column following ``order`` over all rows.

    The sorted rows are checkpointed (written to the shared checkpoint
    folder) before counting, so the counts and the numbered rows come from
    the same materialized partitions even if a task is retried.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.select(
        *df.columns, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).alias(name)
    )


def first_rows(df: DataFrame, order: Sequence[str], n: int | None) -> DataFrame:
    """The first ``n`` rows by the columns ``order``; all when ``n`` is absent or 0."""
    if n is not None and n < 0:
        raise ValueError("limit must not be negative")
    if not n:
        return df
    if n <= MAX_ORDERED_LIMIT:
        return df.orderBy(*order).limit(n)
    return with_global_position(df, [F.col(c) for c in order], "_place").where(F.col("_place") <= n).drop("_place")
