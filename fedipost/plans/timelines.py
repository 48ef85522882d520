"""Jobs over saved timeline statuses: collection, validation, merging and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T
from fedipost.operators import accounts as A
from fedipost.operators import collection as C
from fedipost.operators import gaps as G
from fedipost.operators import passages as M
from fedipost.operators import statuses as S
from fedipost.session import fresh_dir, spread, table


def _statuses(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "statuses")


def flatten_statuses(spark: SparkSession, base: str) -> DataFrame:
    """Every raw status in the flat post shape, username lifted from the account."""
    return C.to_post(_statuses(spark, base))


def filter_min_length(spark: SparkSession, base: str, threshold: int = C.MIN_LENGTH) -> DataFrame:
    """Statuses whose stripped content is longer than ``threshold`` characters."""
    kept = C.filter_min_length(spread(_statuses(spark, base)), threshold)
    return kept.select("id", "hashtag", "fetched_at", F.col("stripped_length").cast("int"))


def select_timeline(
    spark: SparkSession, base: str, instance: str = C.DEFAULT_INSTANCE, hashtag: str = C.DEFAULT_HASHTAG
) -> DataFrame:
    """All rows of one server's hashtag timeline, columns unchanged."""
    return C.select_timeline(_statuses(spark, base), instance, hashtag)


def timeline_page(
    spark: SparkSession,
    base: str,
    instance: str = C.DEFAULT_INSTANCE,
    hashtag: str = C.DEFAULT_HASHTAG,
    cursor: str | None = None,
    limit: int = C.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """The next page of a timeline below ``cursor`` (the newest page when None)."""
    return C.timeline_page(_statuses(spark, base), instance, hashtag, cursor, limit)


def cap_posts(spark: SparkSession, base: str, n: int = C.DEFAULT_CAP) -> DataFrame:
    """The newest ``n`` kept rows of every timeline."""
    return C.cap_posts(_statuses(spark, base), n)


def collect_timeline(
    spark: SparkSession,
    base: str,
    instance: str = C.DEFAULT_INSTANCE,
    hashtag: str = C.DEFAULT_HASHTAG,
    cap: int = C.DEFAULT_CAP,
) -> DataFrame:
    """Collected posts of one timeline, newest first, at most ``cap``."""
    return C.collect_timeline(_statuses(spark, base), instance, hashtag, cap)


def preview_posts(spark: SparkSession, base: str) -> DataFrame:
    """Author and text of the first ten collected posts."""
    posts = collect_timeline(spark, base)
    return posts.where(F.col("position") <= 10).select("position", "username", "sentiment_text")


def count_posts(spark: SparkSession, base: str) -> DataFrame:
    """Raw, kept and collected counts per timeline."""
    return C.count_posts(_statuses(spark, base))


def resume_collection(
    spark: SparkSession,
    base: str,
    cursor: str | None = None,
    kept: int = 0,
    instance: str = C.DEFAULT_INSTANCE,
    hashtag: str = C.DEFAULT_HASHTAG,
    cap: int = C.DEFAULT_CAP,
    path: str | None = None,
) -> DataFrame:
    """Posts that complete a collection stopped at ``cursor`` with ``kept`` posts written.

    They are appended to the posts under ``path`` (a new folder by default), followed by the
    new cursor and count.  Resuming again from the same count writes nothing a second time.
    """
    path = path or fresh_dir(spark, "resumed-collection")
    posts = C.resume_collection(_statuses(spark, base), cursor, kept, instance, hashtag, cap)
    S.write_batch(f"{path}/posts", posts, str(kept))
    added = spark.read.schema(posts.schema).parquet(S.complete_batches(spark, f"{path}/posts", str(kept))[0])
    last = F.max_by("post_id", "position")
    state = added.agg(F.coalesce(last, F.lit(cursor)).alias("cursor"), F.coalesce(F.max("position"), F.lit(kept)).alias("kept"))
    S.write_batch(f"{path}/state", state, str(kept))
    return added


def validate_statuses(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every raw row with its failed checks and a validity flag.

    Valid rows are written to the table ``clean`` under ``path`` (a new folder by default),
    the others to ``quarantine``, and the rows per failed check to ``problems``.
    """
    path = path or fresh_dir(spark, "validated-statuses")
    checked = S.validate_statuses(_statuses(spark, base))
    S.split_validated(checked, f"{path}/clean", f"{path}/quarantine").write.parquet(f"{path}/problems")
    none = F.array().cast("array<string>").alias("problems")
    clean = spark.read.parquet(f"{path}/clean").select("id", "hashtag", "fetched_at", "created_ts", none, F.lit(True).alias("valid"))
    return clean.union(spark.read.parquet(f"{path}/quarantine").select(*clean.columns))


def merge_status_edits(spark: SparkSession, base: str, path: str | None = None, batch: str = "statuses") -> DataFrame:
    """One current row per status id, once the raw rows are merged into the status table under ``path``.

    ``batch`` names these rows; a batch that the table holds already changes nothing.
    """
    return S.upsert_statuses(path or fresh_dir(spark, "status-table"), _statuses(spark, base), batch)


def late_statuses(spark: SparkSession, base: str, threshold_hours: float = 24.0) -> DataFrame:
    """Rows fetched more than ``threshold_hours`` after creation."""
    return S.late_statuses(_statuses(spark, base), threshold_hours)


def daily_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct statuses per UTC day of creation and topic, from current versions."""
    cur = S.merge_status_edits(_statuses(spark, base))
    created = S.parse_instant("created_at")
    rows = cur.where(created.isNotNull() & F.col("content").isNotNull()).select(
        S.utc_date(created).alias("day"),
        L.subject_tag(T.strip_markup("content")).alias("subject_tag"),
    )
    return rows.groupBy("day", "subject_tag").agg(F.count(F.lit(1)).alias("statuses"))


def account_post_counts(spark: SparkSession, base: str) -> DataFrame:
    """One profile per account id: statuses, timelines, active period and bot flag."""
    cur = S.merge_status_edits(_statuses(spark, base)).where(
        F.col("account").isNotNull() & F.col("account.id").isNotNull()
    )
    created = S.parse_instant("created_at")
    # Current versions hold one row per id, so counting rows counts statuses;
    # the set of timeline lists per account stays as small as the hashtags.
    per_status = cur.select(
        F.col("account.id").alias("account_id"),
        F.struct(
            S.id_number("id").alias("n"), F.col("account.username").alias("username"),
            F.col("account.acct").alias("acct"),
        ).alias("latest"),
        created.alias("created_ts"),
        F.col("account.bot").alias("bot"),
        "timelines",
    )
    agg = per_status.groupBy("account_id").agg(
        F.max("latest").alias("latest"),
        F.count(F.lit(1)).alias("statuses"),
        F.size(F.array_distinct(F.flatten(F.collect_set("timelines")))).cast("bigint").alias("timelines"),
        F.min("created_ts").alias("first_created"),
        F.max("created_ts").alias("last_created"),
        F.bool_or(F.coalesce(F.col("bot"), F.lit(False))).alias("bot"),
    )
    return agg.select(
        "account_id",
        F.col("latest.username").alias("username"),
        F.col("latest.acct").alias("acct"),
        "statuses",
        "timelines",
        "first_created",
        "last_created",
        "bot",
    )


def _status_tags(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lower-cased tags of each current status."""
    cur = S.merge_status_edits(_statuses(spark, base))
    return cur.select("id", F.array_distinct(F.transform("tags", lambda t: F.lower(t))).alias("tags"))


def top_hashtags(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` tags carried by the most statuses, each status counted once."""
    tags = _status_tags(spark, base).select("id", F.explode("tags").alias("tag")).where(
        F.col("tag").isNotNull()
    )
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("statuses"))
    top = counts.orderBy(F.col("statuses").desc(), F.col("tag").asc()).limit(k)
    w = Window.orderBy(F.col("statuses").desc(), F.col("tag").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "tag", "statuses")


def hashtag_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Statuses carrying both tags of each unordered pair of tags."""
    tags = _status_tags(spark, base).select(
        F.array_sort(F.filter("tags", lambda t: t.isNotNull())).alias("tags")
    ).where(F.size("tags") >= 2)
    pairs = tags.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("tags") - 1),
                    lambda i: F.transform(
                        F.slice("tags", i + 1, F.size("tags")),
                        lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("statuses"))


def copied_messages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of eight words that at least three accounts posted word for word."""
    return M.copied_messages(S.merge_status_edits(table(spark, base, "statuses")))


def coordinated_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Groups of accounts that post the same passages within an hour, a sign of steered campaigns."""
    return A.coordinated_accounts(S.merge_status_edits(_statuses(spark, base)))


def influential_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Accounts by who mentions them, mentions by influential accounts weighing more."""
    return A.influential_accounts(S.merge_status_edits(_statuses(spark, base)))


def collection_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Spans of each timeline that no saved page covers, with the cursor a backfill must request."""
    return G.collection_gaps(table(spark, base, "page_requests"))


# ---------------------------------------------------------------------------
# Check queries in DuckDB SQL over the same tables.

ISO_INSTANT_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"
CREATED_TS_SQL = (
    f"CASE WHEN regexp_full_match(created_at, '{ISO_INSTANT_SQL}') "
    "THEN TRY_CAST(created_at AS TIMESTAMPTZ) END"
)
ID_NUMBER_SQL = "CASE WHEN regexp_full_match(id, '[0-9]{1,19}') THEN TRY_CAST(id AS DECIMAL(20,0)) END"
STRIPPED_SQL = f"regexp_replace(content, '{T.MARKUP_TAG}', '', 'g')"
COLLECTED_SQL = f"regexp_replace(replace({STRIPPED_SQL}, chr(10), ' '), '{T.EDGE_SPACE}', '', 'g')"

FLATTEN_STATUSES_SQL = """
SELECT id AS post_id, created_at, account.username AS username, content AS sentiment_text, url
FROM statuses
"""

FILTER_MIN_LENGTH_SQL = f"""
SELECT id, hashtag, fetched_at, CAST(length({STRIPPED_SQL}) AS INTEGER) AS stripped_length
FROM statuses WHERE length({STRIPPED_SQL}) > 30
"""

SELECT_TIMELINE_SQL = """
SELECT * FROM statuses
WHERE lower(instance) = 'social.example' AND lower(regexp_replace(hashtag, '^#', '')) = 'gulfcrisis'
"""

TIMELINE_PAGE_SQL = f"""
WITH page AS (
  SELECT id, fetched_at, content, {ID_NUMBER_SQL} AS n FROM statuses
  WHERE lower(instance) = 'social.example' AND lower(hashtag) = 'gulfcrisis'
  ORDER BY n DESC NULLS LAST, fetched_at LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY n DESC NULLS LAST, fetched_at) AS INTEGER) AS page_position,
       id, fetched_at, content,
       last(id) OVER (ORDER BY n DESC NULLS LAST, fetched_at
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS next_cursor
FROM page
"""

CAP_POSTS_SQL = f"""
SELECT instance, hashtag, CAST(rank AS INTEGER) AS rank, id, fetched_at FROM (
  SELECT instance, hashtag, id, fetched_at,
         row_number() OVER (PARTITION BY instance, hashtag
                            ORDER BY {ID_NUMBER_SQL} DESC NULLS LAST, fetched_at) AS rank
  FROM statuses WHERE length({STRIPPED_SQL}) > 30)
WHERE rank <= 2000
"""

COLLECT_TIMELINE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {ID_NUMBER_SQL} DESC NULLS LAST, fetched_at) AS INTEGER) AS position,
         id AS post_id, created_at, account.username AS username, {COLLECTED_SQL} AS sentiment_text, url
  FROM statuses
  WHERE lower(instance) = 'social.example' AND lower(hashtag) = 'gulfcrisis' AND length({STRIPPED_SQL}) > 30)
WHERE position <= 2000
"""

PREVIEW_POSTS_SQL = f"""
SELECT position, username, sentiment_text FROM ({COLLECT_TIMELINE_SQL}) WHERE position <= 10
"""

COUNT_POSTS_SQL = f"""
SELECT instance, hashtag, count(*) AS raw_rows,
       count(CASE WHEN length({STRIPPED_SQL}) > 30 THEN 1 END) AS kept_rows,
       count(DISTINCT CASE WHEN length({STRIPPED_SQL}) > 30 THEN id END) AS distinct_kept_ids,
       least(count(CASE WHEN length({STRIPPED_SQL}) > 30 THEN 1 END), 2000) AS collected
FROM statuses GROUP BY instance, hashtag
"""

VALIDATE_STATUSES_SQL = f"""
SELECT id, hashtag, fetched_at, created_ts, problems, len(problems) = 0 AS valid FROM (
  SELECT id, hashtag, fetched_at, {CREATED_TS_SQL} AS created_ts,
         list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(id, '[0-9]{{1,19}}')
                                  AND TRY_CAST(id AS DECIMAL(20,0)) <= 9223372036854775807, false)
                THEN 'bad_id' END,
           CASE WHEN ({CREATED_TS_SQL}) IS NULL THEN 'bad_created_at' END,
           CASE WHEN content IS NULL OR content = '' THEN 'no_content' END,
           CASE WHEN account IS NULL OR account.username IS NULL OR account.username = ''
                THEN 'no_account' END,
           CASE WHEN url IS NULL THEN 'no_url' END], lambda x: x IS NOT NULL) AS problems
  FROM statuses)
"""

EDITED_TS_SQL = CREATED_TS_SQL.replace("created_at", "edited_at")

MERGE_STATUS_EDITS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {EDITED_TS_SQL} DESC NULLS LAST,
                                fetched_at DESC, content DESC) AS rn
  FROM statuses),
agg AS (
  SELECT id, list_sort(list(DISTINCT hashtag)) AS timelines, min(fetched_at) AS first_fetched_at,
         max(fetched_at) AS last_fetched_at, count(*) AS copies
  FROM statuses GROUP BY id)
SELECT r.id, r.created_at, r.content, r.url, r.account, r.language, r.tags, r.edited_at,
       a.timelines, a.first_fetched_at, a.last_fetched_at, a.copies
FROM ranked r JOIN agg a USING (id) WHERE r.rn = 1
"""

LATE_STATUSES_SQL = f"""
SELECT id, hashtag, fetched_at, created_ts, lag_hours FROM (
  SELECT id, hashtag, fetched_at, {CREATED_TS_SQL} AS created_ts,
         (epoch_us(fetched_at) - epoch_us({CREATED_TS_SQL})) / 3600000000.0 AS lag_hours
  FROM statuses)
WHERE created_ts IS NOT NULL AND lag_hours > 24
"""

_CURRENT_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {EDITED_TS_SQL} DESC NULLS LAST,
                                fetched_at DESC, instance DESC, hashtag DESC, content DESC) AS rn
  FROM statuses) WHERE rn = 1
"""

DAILY_TOPIC_COUNTS_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
tagged AS (
  SELECT CAST(timezone('UTC', {CREATED_TS_SQL}) AS DATE) AS day,
         CASE WHEN contains(lower({STRIPPED_SQL}), 'protest') OR contains(lower({STRIPPED_SQL}), 'embassy')
                OR contains(lower({STRIPPED_SQL}), 'rally') THEN 'Protest/Activism'
              WHEN contains(lower({STRIPPED_SQL}), 'drone') OR contains(lower({STRIPPED_SQL}), 'missile')
                OR contains(lower({STRIPPED_SQL}), 'attack') THEN 'Military Action'
              ELSE 'General Conflict' END AS subject_tag
  FROM cur WHERE ({CREATED_TS_SQL}) IS NOT NULL AND content IS NOT NULL)
SELECT day, subject_tag, count(*) AS statuses FROM tagged GROUP BY day, subject_tag
"""

ACCOUNT_POST_COUNTS_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
ids AS (SELECT DISTINCT id, hashtag FROM statuses),
acc AS (SELECT id, account.id AS account_id, account.username AS username, account.acct AS acct,
               account.bot AS bot, {CREATED_TS_SQL} AS created_ts, {ID_NUMBER_SQL} AS n
        FROM cur WHERE account IS NOT NULL AND account.id IS NOT NULL),
latest AS (SELECT account_id, username, acct FROM (
             SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY n DESC NULLS LAST,
                                          username DESC NULLS FIRST, acct DESC NULLS FIRST) AS rn FROM acc)
           WHERE rn = 1),
tl AS (SELECT a.account_id, count(DISTINCT i.hashtag) AS timelines
       FROM acc a JOIN ids i USING (id) GROUP BY a.account_id),
agg AS (SELECT account_id, count(DISTINCT id) AS statuses, min(created_ts) AS first_created,
               max(created_ts) AS last_created, bool_or(coalesce(bot, false)) AS bot
        FROM acc GROUP BY account_id)
SELECT agg.account_id, latest.username, latest.acct, agg.statuses, tl.timelines,
       agg.first_created, agg.last_created, agg.bot
FROM agg JOIN latest USING (account_id) JOIN tl USING (account_id)
"""

_TAGS_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
t AS (SELECT DISTINCT id, lower(unnest(tags)) AS tag FROM cur)
"""

TOP_HASHTAGS_SQL = (
    _TAGS_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY statuses DESC, tag) AS INTEGER) AS rank, tag, statuses FROM (
  SELECT tag, count(*) AS statuses FROM t WHERE tag IS NOT NULL GROUP BY tag
  ORDER BY statuses DESC, tag LIMIT 20)
"""
)

HASHTAG_PAIRS_SQL = (
    _TAGS_SQL
    + """
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS statuses
FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""
)


def collect_by_pages(spark: SparkSession, base: str, cursor_path: str | None = None) -> DataFrame:
    """Posts collected page by page, with their page and the cursor after it.

    The cursor and kept count after every page read are saved as a table
    (under ``cursor_path``, or a fresh folder), the state a restart resumes from.
    """
    from fedipost.session import fresh_dir

    posts, pages = C.collect_by_pages(_statuses(spark, base))
    pages.write.mode("errorifexists").parquet(cursor_path or fresh_dir(spark, "page-cursors"))
    return posts.withColumn("raw_position", F.col("raw_position").cast("bigint"))


COLLECT_BY_PAGES_SQL = f"""
WITH t AS (
  SELECT id, content, row_number() OVER (ORDER BY {ID_NUMBER_SQL} DESC NULLS LAST, fetched_at) AS raw_position,
         length({STRIPPED_SQL}) > 30 AS kept, {COLLECTED_SQL} AS sentiment_text
  FROM statuses WHERE lower(instance) = 'social.example' AND lower(hashtag) = 'gulfcrisis'),
p AS (SELECT *, CAST(ceil(raw_position / 50) AS INTEGER) AS page_no FROM t),
c AS (SELECT page_no, arg_max(id, raw_position) AS cursor_after FROM p GROUP BY page_no)
SELECT CAST(p.raw_position AS BIGINT) AS raw_position, p.id AS post_id, p.page_no, c.cursor_after, p.sentiment_text
FROM (SELECT * FROM p WHERE kept ORDER BY raw_position LIMIT 2000) p JOIN c USING (page_no)
"""

# With no cursor and nothing kept yet, resuming is collecting from the start.
RESUME_COLLECTION_SQL = COLLECT_TIMELINE_SQL
