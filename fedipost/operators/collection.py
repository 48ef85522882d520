"""Timeline collection: selecting a timeline, paging, length filter and caps.

A timeline is read newest first: id as a number descending, equal ids by
fetched_at ascending.  Pages are ordered limits (``TakeOrderedAndProject``:
each task keeps its own top rows, one small merge).  Caps per timeline rank
in two steps, first inside hash buckets of each timeline and then over the
bucket survivors, so no task ever sorts a whole (possibly very hot) timeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fedipost.functions import text as T
from fedipost.operators.statuses import id_number

DEFAULT_INSTANCE = "social.example"
DEFAULT_HASHTAG = "gulfcrisis"
DEFAULT_CAP = 2000
DEFAULT_PAGE_SIZE = 50
MIN_LENGTH = 30


def timeline_order() -> list[Column]:
    """Newest first: id as a number descending, then fetched_at ascending."""
    return [id_number("id").desc_nulls_last(), F.col("fetched_at").asc_nulls_last()]


def _plain_tag(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, "^#", ""))


def select_timeline(
    statuses: DataFrame, instance: str = DEFAULT_INSTANCE, hashtag: str = DEFAULT_HASHTAG
) -> DataFrame:
    """Rows of one server's hashtag timeline, compared ignoring case and one '#'.

    The predicate touches only ``instance`` and ``hashtag``, so a table stored
    in ``instance=``/``hashtag=`` folders is pruned to the matching folder.
    """
    want_tag = hashtag[1:] if hashtag.startswith("#") else hashtag
    return statuses.where(
        (F.lower(F.col("instance")) == instance.lower())
        & (_plain_tag(F.col("hashtag")) == want_tag.lower())
    )


def stripped_length(content: Column | str = "content") -> Column:
    """Code points of the content once markup is stripped (before trimming)."""
    return F.char_length(T.strip_markup(content))


def filter_min_length(statuses: DataFrame, threshold: int = MIN_LENGTH) -> DataFrame:
    """Rows whose stripped content is longer than ``threshold`` characters."""
    return statuses.withColumn("stripped_length", stripped_length("content")).where(
        F.col("stripped_length") > threshold
    )


def to_post(statuses: DataFrame) -> DataFrame:
    """Flat post shape: post_id, created_at as text, username, sentiment_text, url."""
    return statuses.select(
        F.col("id").alias("post_id"),
        "created_at",
        F.col("account.username").alias("username"),
        F.col("content").alias("sentiment_text"),
        "url",
    )


def collected_text(content: Column | str = "content") -> Column:
    """Post text as collected: markup stripped, LFs flattened, ends trimmed."""
    return T.flatten_newlines(T.strip_markup(content))


# Buckets a group is spread over before its newest rows are ranked.
TOP_N_BUCKETS = 64


def top_n_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], n: int, rank_name: str,
    salt_cols: list[str] = ("id", "fetched_at"),
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked from 1, without one task per group.

    First each group is split into buckets by a hash of ``salt_cols`` and the
    top ``n`` of every bucket is kept, so a hot group is ranked by many tasks;
    then the at most ``buckets * n`` survivors of a group are ranked together.
    Identical rows hash to one bucket, so repeats keep separate ranks.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*salt_cols), F.lit(TOP_N_BUCKETS)))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n)
    second = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    ranked = survivors.withColumn(rank_name, F.row_number().over(second)).where(F.col(rank_name) <= n)
    return ranked.drop("_bucket", "_r").withColumn(rank_name, F.col(rank_name).cast("int"))


def timeline_page(
    statuses: DataFrame,
    instance: str = DEFAULT_INSTANCE,
    hashtag: str = DEFAULT_HASHTAG,
    cursor: str | None = None,
    limit: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """The next ``limit`` rows older than ``cursor`` and the cursor after them."""
    if limit < 1:
        raise ValueError("limit must be at least 1")
    rows = select_timeline(statuses, instance, hashtag)
    if cursor is not None:
        rows = rows.where(id_number("id") < F.lit(cursor).try_cast("decimal(20,0)"))
    page = rows.orderBy(*timeline_order()).limit(limit)
    w = Window.orderBy(*timeline_order())
    return page.select(
        F.row_number().over(w).cast("int").alias("page_position"),
        "id",
        "fetched_at",
        "content",
        F.last("id").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "next_cursor"
        ),
    )


def cap_posts(statuses: DataFrame, n: int = DEFAULT_CAP, threshold: int = MIN_LENGTH) -> DataFrame:
    """The newest ``n`` kept rows of each (instance, hashtag) timeline, ranked from 1."""
    kept = filter_min_length(statuses, threshold).select("instance", "hashtag", "id", "fetched_at")
    ranked = top_n_per_group(kept, ["instance", "hashtag"], timeline_order(), n, "rank")
    return ranked.select("instance", "hashtag", "rank", "id", "fetched_at")


def _post_columns(kept: DataFrame) -> DataFrame:
    return kept.select(
        "instance",
        "hashtag",
        F.col("id").alias("post_id"),
        "id",
        "fetched_at",
        "created_at",
        F.col("account.username").alias("username"),
        collected_text("content").alias("sentiment_text"),
        "url",
    )


def collect_timeline(
    statuses: DataFrame,
    instance: str = DEFAULT_INSTANCE,
    hashtag: str = DEFAULT_HASHTAG,
    cap: int = DEFAULT_CAP,
    threshold: int = MIN_LENGTH,
) -> DataFrame:
    """Posts of one timeline: stripped, short ones dropped, newest ``cap`` kept.

    Nothing is deduplicated; repeated rows and ids each take a position.  Every task keeps
    its own newest ``cap`` rows, and only those are merged and numbered.
    """
    kept = filter_min_length(select_timeline(statuses, instance, hashtag), threshold)
    newest = _post_columns(kept.orderBy(*timeline_order()).limit(cap))
    ranked = newest.withColumn("position", F.row_number().over(Window.orderBy(*timeline_order())).cast("int"))
    return ranked.select("position", "post_id", "created_at", "username", "sentiment_text", "url")


def collect_all_timelines(
    statuses: DataFrame, cap: int = DEFAULT_CAP, threshold: int = MIN_LENGTH
) -> DataFrame:
    """collect_timeline for every (instance, hashtag) pair at once."""
    kept = _post_columns(filter_min_length(statuses, threshold))
    ranked = top_n_per_group(kept, ["instance", "hashtag"], timeline_order(), cap, "position")
    return ranked.select(
        "instance", "hashtag", "position", "post_id", "created_at", "username", "sentiment_text", "url"
    )


def count_posts(statuses: DataFrame, cap: int = DEFAULT_CAP, threshold: int = MIN_LENGTH) -> DataFrame:
    """Raw, kept and collected row counts per timeline."""
    kept = stripped_length("content") > threshold
    # Per id first (partial, so repeats collapse on the mappers), then per timeline.
    per_id = statuses.groupBy("instance", "hashtag", "id").agg(
        F.count(F.lit(1)).alias("raw"), F.count(F.when(kept, F.lit(1))).alias("kept")
    )
    return per_id.groupBy("instance", "hashtag").agg(
        F.sum("raw").cast("bigint").alias("raw_rows"),
        F.sum("kept").cast("bigint").alias("kept_rows"),
        F.count(F.when((F.col("kept") > 0) & F.col("id").isNotNull(), F.lit(1))).alias("distinct_kept_ids"),
    ).withColumn("collected", F.least(F.col("kept_rows"), F.lit(cap).cast("bigint")))


def resume_collection(
    statuses: DataFrame,
    cursor: str | None,
    kept: int,
    instance: str = DEFAULT_INSTANCE,
    hashtag: str = DEFAULT_HASHTAG,
    cap: int = DEFAULT_CAP,
    threshold: int = MIN_LENGTH,
) -> DataFrame:
    """Posts that complete a stopped collection, read from below its cursor."""
    if not 0 <= kept <= cap:
        raise ValueError("kept must be between 0 and cap")
    rows = select_timeline(statuses, instance, hashtag)
    if cursor is not None:
        rows = rows.where(id_number("id") < F.lit(cursor).try_cast("decimal(20,0)"))
    if cap - kept == 0:
        rows = rows.limit(0)
    posts = collect_timeline(rows, instance, hashtag, max(cap - kept, 1), threshold)
    return posts.withColumn("position", (F.col("position") + F.lit(kept)).cast("int"))


def collect_by_pages(
    statuses: DataFrame,
    instance: str = DEFAULT_INSTANCE,
    hashtag: str = DEFAULT_HASHTAG,
    cap: int = DEFAULT_CAP,
    page_size: int = DEFAULT_PAGE_SIZE,
    threshold: int = MIN_LENGTH,
) -> tuple[DataFrame, DataFrame]:
    """Collection page by page: the posts, and the cursor and kept count after each page read.

    Page n holds raw timeline positions page_size*(n-1)+1 .. page_size*n.
    Reading stops after the first page at which the kept rows reach ``cap``;
    the posts are the first ``cap`` kept rows with their raw position, page
    and the cursor after their page (the id of the page's last raw row).

    Only as many pages as needed are read: the newest ``k`` pages of narrow key
    rows are taken as an ordered limit (each task keeps its own top rows), and
    ``k`` doubles until they hold ``cap`` kept rows or the timeline ends.  The
    pages read are checkpointed, numbered and summarized; the text of the at
    most ``cap`` collected posts is fetched afterwards with a semi-join.
    """
    from fedipost.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(statuses.sparkSession)
    timeline = select_timeline(statuses, instance, hashtag)
    keys = timeline.select("id", "fetched_at", (stripped_length("content") > threshold).alias("kept"))
    total = keys.count()
    pages_wanted = max(1, -(-cap // page_size))
    while True:
        head = keys.orderBy(*timeline_order()).limit(pages_wanted * page_size)
        w = Window.orderBy(*timeline_order())
        numbered = head.withColumn("raw_position", F.row_number().over(w).cast("bigint")).checkpoint(eager=True)
        kept = numbered.where("kept").count()
        if kept >= cap or pages_wanted * page_size >= total:
            break
        pages_wanted *= 2
    placed = numbered.withColumn("page_no", F.ceil(F.col("raw_position") / page_size).cast("int"))
    top = placed.where("kept").orderBy("raw_position").limit(cap)
    last_page = top.agg(F.max("page_no")).first()[0] or 0
    read = placed.where(F.col("page_no") <= last_page)
    pages = read.groupBy("page_no").agg(
        F.max_by("id", "raw_position").alias("cursor_after"),
        F.count(F.when(F.col("kept"), 1)).alias("kept_on_page"),
    )
    running = Window.orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    pages = pages.select(
        "page_no", "cursor_after", F.least(F.sum("kept_on_page").over(running), F.lit(cap)).alias("kept_total")
    )
    # Exact repeats share id and fetched_at and have equal text, so one copy per key suffices.
    wanted = top.select("id", "fetched_at").distinct()
    texts = (
        timeline.join(F.broadcast(wanted), ["id", "fetched_at"], "left_semi")
        .dropDuplicates(["id", "fetched_at"])
        .select("id", "fetched_at", collected_text("content").alias("sentiment_text"))
    )
    posts = (
        top.join(texts, ["id", "fetched_at"], "left")
        .join(F.broadcast(pages.select("page_no", "cursor_after")), "page_no")
        .select("raw_position", F.col("id").alias("post_id"), "page_no", "cursor_after", "sentiment_text")
    )
    return posts, pages
