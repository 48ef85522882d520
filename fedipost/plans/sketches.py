"""Cheap estimates over all statuses: distinct authors, text-length quantiles, frequent tags.

Each uses a mergeable sketch inside an ordinary aggregation (HyperLogLog++,
a quantile summary, a frequent-items sketch), so partial sketches are built
on every mapper and only the small sketches are shuffled; memory per group
stays bounded however hot the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedipost.operators.collection import stripped_length
from fedipost.operators.statuses import parse_instant, utc_date
from fedipost.session import table

# Estimates below this are recounted exactly, so small days are exact.
EXACT_BELOW = 200
# Relative standard deviation of the HyperLogLog++ estimate (1%).
HLL_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most rows / 10,000.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; its count error stays far below 1% of rows.
TRACKED_ITEMS = 4_096


def approx_distinct_authors(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct authors and exact rows per UTC day of posting."""
    s = table(spark, base, "statuses")
    rows = s.select(
        F.col("account.id").alias("author"), utc_date(parse_instant("created_at")).alias("day")
    ).where(F.col("author").isNotNull() & F.col("day").isNotNull())
    est = rows.groupBy("day").agg(
        F.approx_count_distinct("author", HLL_RSD).alias("approx"), F.count(F.lit(1)).alias("rows")
    )
    small_days = est.where(F.col("approx") < EXACT_BELOW).select("day")
    exact = rows.join(F.broadcast(small_days), "day").groupBy("day").agg(
        F.count_distinct("author").alias("exact")
    )
    return est.join(exact, "day", "left").select(
        "day", F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("authors"), "rows"
    )


def approx_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and upper quantiles of stripped post length per hashtag."""
    s = table(spark, base, "statuses").where(F.col("content").isNotNull())
    q = s.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(stripped_length("content"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select(
        "hashtag", "rows", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_hashtags(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Up to ``k`` most frequent tags over all raw rows, from one frequent-items sketch."""
    s = table(spark, base, "statuses")
    tags = s.select(F.explode(F.array_distinct(F.transform("tags", lambda t: F.lower(t)))).alias("tag")).where(
        F.col("tag").isNotNull()
    )
    top = tags.agg(F.expr(f"approx_top_k(tag, {k}, {TRACKED_ITEMS})").alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("tag"), F.col("t.count").cast("bigint").alias("estimate")
    )
    w = Window.orderBy(F.col("estimate").desc(), F.col("tag").asc())
    return items.select(F.row_number().over(w).cast("int").alias("rank"), "tag", "estimate")


# ---------------------------------------------------------------------------
# Check queries in DuckDB SQL over the same tables (exact counts; the
# estimates equal them while groups are small).

APPROX_DISTINCT_AUTHORS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT author) AS authors, count(*) AS rows
FROM (SELECT account.id AS author,
             CASE WHEN regexp_full_match(created_at,
                    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
                  THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS ts
      FROM statuses)
WHERE author IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

APPROX_TOP_HASHTAGS_SQL = """
WITH t AS (SELECT DISTINCT s.rid, lower(u.tag) AS tag
           FROM (SELECT row_number() OVER () AS rid, tags FROM statuses) s, unnest(s.tags) AS u(tag)),
c AS (SELECT tag, count(*) AS estimate FROM t WHERE tag IS NOT NULL GROUP BY tag ORDER BY estimate DESC, tag LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY estimate DESC, tag) AS INTEGER) AS rank, tag, estimate FROM c
"""
