"""Saved timeline pages (JSON) as status rows with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACCOUNT_SCHEMA = "STRUCT<id: STRING, username: STRING, acct: STRING, display_name: STRING, bot: BOOLEAN>"
STATUS_SCHEMA = (
    "id STRING, created_at STRING, content STRING, url STRING, "
    f"account {ACCOUNT_SCHEMA}, language STRING, tags ARRAY<STRING>, instance STRING, hashtag STRING, "
    "edited_at STRING, fetched_at TIMESTAMP"
)
STATUS_COLUMNS = [
    "id", "created_at", "content", "url", "account", "language", "tags", "instance", "hashtag", "edited_at",
    "fetched_at",
]
# fetched_at is written and read as an ISO instant with microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
CORRUPT = "_corrupt_record"


def read_statuses(
    spark: SparkSession,
    path: str,
    pages: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read statuses saved as JSON, with the declared schema (never inferred).

    ``pages=False`` reads one status per line, and also one-line arrays of
    statuses; ``pages=True`` reads files that each hold one (possibly
    pretty-printed) array, a file being one unsplittable record.  Absent
    fields are null and unknown fields are ignored.  Folders named
    ``instance=X/hashtag=Y`` supply those columns and are pruned by filters.

    Malformed JSON fails the job, unless ``quarantine_path`` is given: then
    the text of malformed records is written there and the rest is returned.
    """
    if pages and not _line_files(spark, path).isEmpty():
        raise ValueError(f"{path} holds files with one status per line; read them with pages=False")
    reader = spark.read.option("multiLine", pages).option("timestampFormat", TIMESTAMP_FORMAT)
    if quarantine_path is None:
        return reader.schema(STATUS_SCHEMA).option("mode", "FAILFAST").json(path).select(*STATUS_COLUMNS)
    schema = STATUS_SCHEMA + f", {CORRUPT} STRING"
    raw = reader.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).json(path)
    raw.where(F.col(CORRUPT).isNotNull()).select(
        F.col("_metadata.file_path").alias("file"), F.col("id"), F.col(CORRUPT).alias("text")
    ).write.mode("errorifexists").parquet(quarantine_path)
    return raw.where(F.col(CORRUPT).isNull()).select(*STATUS_COLUMNS)


def _line_files(spark: SparkSession, path: str) -> DataFrame:
    """Files with more than one JSON value, of which a page reader would return only the first.

    Only between such values does a line end in a closing brace or bracket and the next one
    start with an opening one: inside a page a comma would stand between them.
    """
    return spark.read.text(path, wholetext=True).where(F.col("value").rlike(r"[\]}][ \t\r]*\n\s*[\[{]")).select("value")


def write_statuses(statuses: DataFrame, path: str, by_timeline: bool = False) -> None:
    """Save statuses as JSON Lines, optionally in instance=/hashtag= folders."""
    w = statuses.write.mode("errorifexists").option("timestampFormat", TIMESTAMP_FORMAT)
    if by_timeline:
        w = w.partitionBy("instance", "hashtag")
    w.json(path)
