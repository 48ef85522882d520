"""Runs that read or write files: collection deliverables and result CSVs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T
from fedipost.operators import collection as C
from fedipost.plans.language import preprocess_posts
from fedipost.plans.post_text import drop_stop_words
from fedipost.session import fresh_dir, stored, table
from fedipost.sources.csv import (
    POST_CSV_COLUMNS,
    read_single_csv,
    write_csv_folder,
    write_single_csv,
)
from fedipost.sources.statuses import read_statuses



log = logging.getLogger(__name__)


def collect_to_csv(statuses: DataFrame, out_path: str, instance: str = C.DEFAULT_INSTANCE,
                   hashtag: str = C.DEFAULT_HASHTAG, cap: int = C.DEFAULT_CAP) -> dict:
    """Collect one timeline and write the posts as one CSV deliverable.

    Returns the kept count, whether a file was written, and the username and
    text of the first ten posts.  No file is written when nothing is kept.
    """
    return deliver_posts(stored(C.collect_timeline(statuses, instance, hashtag, cap), "collected-posts"), out_path)


def deliver_posts(posts: DataFrame, out_path: str) -> dict:
    """Write stored posts as one CSV file and report them, as ``collect_to_csv`` does."""
    kept = posts.count()
    written = write_single_csv(posts, out_path, ["position"], POST_CSV_COLUMNS) if kept else False
    preview = [
        (r["username"], r["sentiment_text"])
        for r in posts.where(F.col("position") <= 10).orderBy("position").collect()
    ]
    log.info("kept %d posts; the first ten: %s", kept, preview)
    return {"kept": kept, "written": written, "path": out_path if written else None, "preview": preview}


def write_posts_csv(spark: SparkSession, base: str) -> DataFrame:
    """Collected posts written as one CSV file, returned as read back from it."""
    posts = C.collect_timeline(table(spark, base, "statuses"))
    target = fresh_dir(spark, "posts-csv") + "/posts.csv"
    if not write_single_csv(posts, target, ["position"], POST_CSV_COLUMNS):
        return spark.createDataFrame([], "line_no BIGINT, " + ", ".join(f"{c} STRING" for c in POST_CSV_COLUMNS))
    return read_single_csv(spark, target, POST_CSV_COLUMNS)


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Write a result table as CSV in file order (header even when empty, overwriting) and read it back."""
    order = [c for c in ("export_file", "line_no") if c in df.columns]
    write_csv_folder(df, path, overwrite=True, order_by=order)
    back = df.sparkSession.read.options(header=True, multiLine=True, escape='"').schema(
        ", ".join(f"`{c}` STRING" for c in df.columns)
    ).csv(path)
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in df.dtypes])


def write_result_csv(spark: SparkSession, base: str) -> DataFrame:
    """The default cleaning run written as a result CSV and read back."""
    result = preprocess_posts(spark, base)
    return write_result(result, fresh_dir(spark, "result-csv"))


def collect_and_clean(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Collect every timeline, clean and tag the posts, and write them by timeline."""
    posts = C.collect_all_timelines(table(spark, base, "statuses"))
    cleaned = posts.select(
        "instance",
        "hashtag",
        "position",
        "post_id",
        "username",
        "sentiment_text",
        L.subject_tag("sentiment_text").alias("subject_tag"),
        T.clean_patterns("sentiment_text").alias("final_text"),
    )
    cleaned = drop_stop_words(cleaned, "final_text", table(spark, base, "stop_words"))
    out_path = out_path or fresh_dir(spark, "collected-posts")
    cleaned.write.mode("errorifexists").partitionBy("instance", "hashtag").parquet(out_path)
    back = spark.read.parquet(out_path)
    return back.select(*cleaned.columns)


def read_and_collect(spark: SparkSession, pages_path: str, instance: str = C.DEFAULT_INSTANCE,
                     hashtag: str = C.DEFAULT_HASHTAG, cap: int = C.DEFAULT_CAP, pages: bool = False) -> DataFrame:
    """collect_timeline over statuses saved as JSON pages, pruned to the timeline's folder."""
    return C.collect_timeline(read_statuses(spark, pages_path, pages), instance, hashtag, cap)


def collect_saved_pages(spark: SparkSession, pages_path: str, out_path: str, instance: str = C.DEFAULT_INSTANCE,
                        hashtag: str = C.DEFAULT_HASHTAG, cap: int = C.DEFAULT_CAP, pages: bool = False) -> tuple[DataFrame, dict]:
    """The whole collection run: posts of one timeline from saved JSON pages, written as one CSV file.

    Returns the posts and the report of ``collect_to_csv``, which is logged too.
    """
    posts = stored(read_and_collect(spark, pages_path, instance, hashtag, cap, pages), "collected-posts")
    return posts, deliver_posts(posts, out_path)


# ---------------------------------------------------------------------------
# Check queries in DuckDB SQL over the same tables.


def _sql_checks():
    from fedipost.plans.language import PREPROCESS_POSTS_SQL
    from fedipost.plans.post_text import _chain_sql
    from fedipost.plans.timelines import COLLECT_TIMELINE_SQL, COLLECTED_SQL, ID_NUMBER_SQL, STRIPPED_SQL

    posts_csv = f"""
SELECT CAST(position AS BIGINT) AS line_no, nullif(created_at, '') AS created_at,
       nullif(username, '') AS username, nullif(sentiment_text, '') AS sentiment_text, nullif(url, '') AS url
FROM ({COLLECT_TIMELINE_SQL})
"""
    result_csv = f"""
SELECT nullif(export_file, '') AS export_file, line_no, nullif(created_at, '') AS created_at,
       nullif(username, '') AS username, nullif(sentiment_text, '') AS sentiment_text, nullif(url, '') AS url,
       nullif(final_text, '') AS final_text
FROM ({PREPROCESS_POSTS_SQL})
"""
    tag = """CASE WHEN sentiment_text IS NULL THEN NULL
     WHEN contains(lower(sentiment_text), 'protest') OR contains(lower(sentiment_text), 'embassy')
       OR contains(lower(sentiment_text), 'rally') THEN 'Protest/Activism'
     WHEN contains(lower(sentiment_text), 'drone') OR contains(lower(sentiment_text), 'missile')
       OR contains(lower(sentiment_text), 'attack') THEN 'Military Action'
     ELSE 'General Conflict' END"""
    final = (
        f"array_to_string(list_filter(regexp_extract_all({_chain_sql('sentiment_text')}, '{T.NON_SPACE}'), "
        "lambda w: NOT list_contains(sw.words, lower(w))), ' ')"
    )
    collect_clean = f"""
WITH sw AS (SELECT list(word) AS words FROM stop_words),
c AS (
  SELECT * FROM (
    SELECT instance, hashtag,
           CAST(row_number() OVER (PARTITION BY instance, hashtag
                                   ORDER BY {ID_NUMBER_SQL} DESC NULLS LAST, fetched_at) AS INTEGER) AS position,
           id AS post_id, account.username AS username, {COLLECTED_SQL} AS sentiment_text
    FROM statuses WHERE length({STRIPPED_SQL}) > 30)
  WHERE position <= 2000)
SELECT instance, hashtag, position, post_id, username, sentiment_text, {tag} AS subject_tag,
       {final} AS final_text
FROM c, sw
"""
    return posts_csv, result_csv, collect_clean


WRITE_POSTS_CSV_SQL, WRITE_RESULT_CSV_SQL, COLLECT_AND_CLEAN_SQL = _sql_checks()


def continue_collection(statuses: DataFrame, posts_path: str, cap: int = C.DEFAULT_CAP,
                        instance: str = C.DEFAULT_INSTANCE, hashtag: str = C.DEFAULT_HASHTAG,
                        page_size: int = C.DEFAULT_PAGE_SIZE) -> int:
    """Continue a collection whose posts are stored at ``posts_path``; return how many posts were added.

    The state of a stopped run is read from its own posts table: the kept
    count is the number of posts, and reading goes on at the last one's id, also
    where the cap cut its page.  New posts continue the positions and are written
    as one new ``run=<n>`` folder, so each run's posts and its new state land
    together and none is written twice.
    """
    spark = statuses.sparkSession
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(posts_path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    kept, cursor, run, again = 0, None, 0, 0
    if fs.exists(root):
        done = spark.read.parquet(posts_path)
        last = done.orderBy(F.col("position").desc()).select("position", "post_id").first()
        if last is not None:
            kept, cursor = int(last["position"]), last["post_id"]
            # A status saved several times may be cut in between: its stored rows are read again and skipped.
            again = done.where(F.col("post_id") == cursor).count()
            run = int(done.agg(F.max("run")).first()[0]) + 1
    if kept >= cap:
        return 0
    rows = C.select_timeline(statuses, instance, hashtag)
    if cursor is not None:
        rows = rows.where(C.id_number("id") <= F.lit(cursor).try_cast("decimal(20,0)"))
    posts, _ = C.collect_by_pages(rows, instance, hashtag, cap - kept + again, page_size)
    added = posts.select(
        (F.col("raw_position").cast("long")).alias("raw_position"), "post_id", "cursor_after", "sentiment_text"
    )
    w = Window.orderBy("raw_position")
    numbered = added.select(
        (F.row_number().over(w) + F.lit(kept - again)).cast("int").alias("position"), "post_id", "cursor_after",
        "sentiment_text",
    ).where(F.col("position") > kept)
    numbered.write.mode("errorifexists").parquet(f"{posts_path.rstrip('/')}/run={run}")
    return spark.read.parquet(f"{posts_path.rstrip('/')}/run={run}").count()
