"""Status upkeep: validation, time parsing, merging edits and lateness.

All jobs here are built-in expressions plus, where rows are merged, one
hash aggregation on the status id.  Aggregations are partial (map-side), so an
id or an account holding a large share of the rows is reduced on every
mapper before the shuffle instead of landing whole on one reducer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ISO 8601 instant: date, 'T', time, optional 1-6 digit fraction, then 'Z'
# or an offset +HH:MM / -HH:MM.  ASCII digits only.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# A status id: 1 to 19 ASCII digits, at most the largest signed 64-bit value.
STATUS_ID = r"^[0-9]{1,19}\z"
MAX_STATUS_ID = 9223372036854775807

PROBLEMS = ("bad_id", "bad_created_at", "no_content", "no_account", "no_url")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: Column | str) -> Column:
    """ISO 8601 text as a timestamp; null unless well-formed and a real instant."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c, F.lit(ISO_INSTANT_FORMAT)))


def id_number(c: Column | str) -> Column:
    """A status id as an exact number for ordering; null when not all digits."""
    c = _col(c)
    return F.when(c.rlike(STATUS_ID), c.try_cast("decimal(20,0)"))


def valid_id(c: Column | str) -> Column:
    """True for 1 to 19 ASCII digits not above the largest signed 64-bit value; false otherwise, null included."""
    n = id_number(c)
    return F.coalesce(n.isNotNull() & (n <= F.lit(MAX_STATUS_ID).cast("decimal(20,0)")), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def validate_statuses(statuses: DataFrame) -> DataFrame:
    """Check each raw row; ``problems`` lists failed checks, ``valid`` is true when none failed."""
    created = parse_instant("created_at")
    checks = [
        ("bad_id", ~valid_id("id")),
        ("bad_created_at", created.isNull()),
        ("no_content", F.col("content").isNull() | (F.col("content") == "")),
        (
            "no_account",
            F.col("account").isNull()
            | F.col("account.username").isNull()
            | (F.col("account.username") == ""),
        ),
        ("no_url", F.col("url").isNull()),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return statuses.select(
        "*", created.alias("created_ts"), problems.alias("problems")
    ).withColumn("valid", F.size("problems") == 0)


def split_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to ``clean_path`` and the rest, with reasons, to ``quarantine_path``.

    Returns the count per problem, computed from the quarantine table just
    written, so the report and the tables cannot disagree.
    """
    validated.where("valid").drop("problems", "valid").write.mode("errorifexists").parquet(clean_path)
    validated.where("NOT valid").write.mode("errorifexists").parquet(quarantine_path)
    q = validated.sparkSession.read.parquet(quarantine_path)
    return q.select(F.explode("problems").alias("problem")).groupBy("problem").count()


def merge_status_edits(statuses: DataFrame) -> DataFrame:
    """One current row per status id; edits replace older versions.

    Versions are ordered by edited_at as an instant (never edited first), then
    fetched_at; the last one is current.  The merge is an associative
    aggregate (max of a version struct, min/max times, count, set union), so
    re-merging the same rows in any order or batches gives the same table.
    """
    version = F.struct(
        parse_instant("edited_at").alias("edited_ts"),
        F.col("fetched_at"),
        F.col("created_at"),
        F.col("content"),
        F.col("url"),
        F.col("account"),
        F.col("language"),
        F.col("tags"),
        F.col("edited_at"),
    )
    merged = statuses.groupBy("id").agg(
        F.max(version).alias("v"),
        F.array_sort(F.collect_set("hashtag")).alias("timelines"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return merged.select(
        "id",
        "v.created_at",
        "v.content",
        "v.url",
        "v.account",
        "v.language",
        "v.tags",
        "v.edited_at",
        "timelines",
        "first_fetched_at",
        "last_fetched_at",
        "copies",
    )


def current_with_timeline(statuses: DataFrame) -> DataFrame:
    """Current versions that also keep the instance and hashtag of the current row."""
    version = F.struct(
        parse_instant("edited_at").alias("edited_ts"),
        F.col("fetched_at"),
        F.col("instance"),
        F.col("hashtag"),
        F.col("content"),
        F.col("language"),
    )
    return statuses.groupBy("id").agg(F.max(version).alias("v")).select(
        "id", "v.instance", "v.hashtag", "v.content", "v.language"
    )


def late_statuses(statuses: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Rows saved more than ``threshold_hours`` after their valid creation time."""
    created = parse_instant("created_at")
    lag = (F.unix_micros("fetched_at") - F.unix_micros(created)) / F.lit(3_600_000_000.0)
    return (
        statuses.select("id", "hashtag", "fetched_at", created.alias("created_ts"), lag.alias("lag_hours"))
        .where(F.col("created_ts").isNotNull() & (F.col("lag_hours") > F.lit(float(threshold_hours))))
    )


def complete_batches(spark: SparkSession, store_path: str, batch_id: str = "*") -> list[str]:
    """Folders of a status log whose write was finished, for one batch or all."""
    root = store_path.rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/batch={batch_id}/try=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getParent().toString() for f in found)


def write_batch(store_path: str, rows: DataFrame, batch_id: str) -> None:
    """Write ``rows`` as one batch of the log at ``store_path``, unless that batch is complete already.

    Every write gets a folder of its own, and one that a crash left half-written is
    neither read nor taken for the batch.
    """
    if not complete_batches(rows.sparkSession, store_path, batch_id):
        rows.write.parquet(f"{store_path.rstrip('/')}/batch={batch_id}/try={uuid.uuid4().hex}")


def upsert_statuses(store_path: str, new_rows: DataFrame, batch_id: str) -> DataFrame:
    """Add one batch of raw rows to the status log at ``store_path`` and return the current table.

    The log keeps each batch under ``batch=<batch_id>``; a batch already
    stored is not written again, so re-merging the same input changes
    nothing, while a late-arriving older version cannot replace a newer one
    because the current row is chosen by version order, not arrival.
    """
    spark = new_rows.sparkSession
    write_batch(store_path, new_rows, batch_id)
    return merge_status_edits(spark.read.schema(new_rows.schema).parquet(*complete_batches(spark, store_path)))
