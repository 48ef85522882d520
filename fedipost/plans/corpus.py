"""Corpus profiles over exported posts: terms, topics, links, duplicates and limits.

Counting jobs explode per-row arrays and aggregate once by the counted value.
Each row contributes its values once as occurrences and once, deduplicated,
as "rows holding it", so one shuffle counts both, and partial aggregation
collapses frequent words before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T
from fedipost.operators.collection import top_n_per_group
from fedipost.operators.ordering import first_rows
from fedipost.operators.topics import TOPICS, discover_topics as learn_topics
from fedipost.plans.language import filter_language
from fedipost.plans.post_text import drop_stop_words
from fedipost.session import fresh_dir, spread, table

POST_KEY = ["export_file", "line_no"]
POST_COLUMNS = ["export_file", "line_no", "created_at", "username", "sentiment_text", "url"]


def _with_final_text(spark: SparkSession, base: str, posts: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of the posts and their cleaned text as final_text."""
    chain = posts.select(*columns, T.clean_patterns("sentiment_text").alias("final_text"))
    return drop_stop_words(chain, "final_text", table(spark, base, "stop_words"))


def _terms(final_text: Column) -> Column:
    """Space-separated pieces of cleaned text; empty text gives no pieces."""
    return F.filter(F.split(final_text, " "), lambda t: t != "")


def count_values(rows: DataFrame, array_col: str, value_name: str, count_name: str) -> DataFrame:
    """Per value: total occurrences and number of rows holding it at least once."""
    arr = F.col(array_col)
    tagged = F.concat(
        F.transform(arr, lambda v: F.struct(v.alias("v"), F.lit(1).alias("occ"), F.lit(0).alias("row"))),
        F.transform(F.array_distinct(arr), lambda v: F.struct(v.alias("v"), F.lit(0).alias("occ"), F.lit(1).alias("row"))),
    )
    exploded = rows.select(F.explode(tagged).alias("e")).select(
        F.col("e.v").alias(value_name), "e.occ", "e.row"
    )
    return exploded.groupBy(value_name).agg(
        F.sum("occ").cast("bigint").alias(count_name),
        F.sum("row").cast("bigint").alias("posts"),
    )


def corpus_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and posts of every term of the cleaned corpus."""
    posts = spread(table(spark, base, "post_exports"))
    rows = _with_final_text(spark, base, posts).select(_terms(F.col("final_text")).alias("terms"))
    return count_values(rows, "terms", "term", "occurrences")


def top_terms_by_topic(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent cleaned terms of each topic."""
    posts = spread(table(spark, base, "post_exports")).where(F.col("sentiment_text").isNotNull())
    # Label and terms are computed once per post, before the explode, so the
    # exploded rows do not carry the post text.
    cleaned = _with_final_text(spark, base, posts, L.subject_tag("sentiment_text").alias("subject_tag"))
    labelled = cleaned.select("subject_tag", _terms(F.col("final_text")).alias("terms"))
    rows = labelled.select("subject_tag", F.explode("terms").alias("term"))
    counts = rows.groupBy("subject_tag", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    # A topic's vocabulary is ranked in hash buckets of terms first, so a large
    # k never puts a whole topic's vocabulary in one task.
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    ranked = top_n_per_group(counts, ["subject_tag"], order, k, "rank", salt_cols=["term"])
    return ranked.select("subject_tag", "rank", "term", "occurrences")


def discover_topics(spark: SparkSession, base: str, k: int = TOPICS, path: str | None = None) -> DataFrame:
    """One of ``k`` learnt topics for every English post; each topic's typical terms are written to ``path``."""
    rows = _with_final_text(spark, base, filter_language(spark, base), *map(F.col, POST_KEY))
    topics, terms = learn_topics(rows.select(*POST_KEY, "final_text"), F.coalesce(_terms(F.col("final_text")), F.array().cast("array<string>")), k)
    terms.write.parquet(path or fresh_dir(spark, "topic-terms"))
    return topics.select(*POST_KEY, "topic")


def topic_summary(spark: SparkSession, base: str) -> DataFrame:
    """Posts, distinct texts and cleaned-text volume per topic."""
    posts = spread(table(spark, base, "post_exports")).where(F.col("sentiment_text").isNotNull())
    rows = _with_final_text(
        spark,
        base,
        posts,
        L.subject_tag("sentiment_text").alias("subject_tag"),
        F.unhex(F.sha2("sentiment_text", 256)).alias("text_hash"),
    )
    return rows.groupBy("subject_tag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("text_hash").alias("distinct_texts"),
        F.sum(F.char_length("final_text")).cast("bigint").alias("final_chars"),
        F.count(F.when(F.col("final_text") == "", F.lit(1))).alias("empty_final"),
    )


def link_domain(link: Column) -> Column:
    """Host of a link: scheme dropped, cut at '/', '?', '#' or ':', lower-cased, one 'www.' dropped."""
    host = F.regexp_extract(F.regexp_replace(link, r"^https?://", ""), r"^[^/?#:]*", 0)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def link_domains(spark: SparkSession, base: str) -> DataFrame:
    """Links and linking posts per web domain."""
    posts = spread(table(spark, base, "post_exports"))
    rows = posts.select(
        F.filter(
            F.transform(F.regexp_extract_all("sentiment_text", F.lit(T.LINK), 0), link_domain),
            lambda d: d != "",
        ).alias("domains")
    )
    return count_values(rows, "domains", "domain", "links")


def dedupe_exported_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per post identity (url, else author, time and text), first in file order."""
    posts = table(spark, base, "post_exports")
    identity = F.when(
        F.col("url").isNotNull(),
        F.struct(F.col("url"), F.lit(None).cast("string").alias("u"), F.lit(None).cast("string").alias("c"),
                 F.lit(None).cast("string").alias("t")),
    ).otherwise(
        F.struct(F.lit(None).cast("string").alias("url"), F.col("username").alias("u"),
                 F.col("created_at").alias("c"), F.col("sentiment_text").alias("t"))
    )
    first = F.struct(*[F.col(c) for c in POST_COLUMNS])
    agg = posts.groupBy(identity.alias("identity")).agg(
        F.min(first).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(*[F.col(f"first.{c}").alias(c) for c in POST_COLUMNS], "copies")


def limit_rows(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """The first ``n`` posts in file order; all when ``n`` is absent or 0."""
    return first_rows(table(spark, base, "post_exports"), POST_KEY, n)


# ---------------------------------------------------------------------------
# Check queries in DuckDB SQL over the same tables.


def _final_text_sql() -> str:
    from fedipost.plans.post_text import _chain_sql

    return (
        f"array_to_string(list_filter(regexp_extract_all({_chain_sql('sentiment_text')}, '{T.NON_SPACE}'), "
        "lambda w: NOT list_contains(sw.words, lower(w))), ' ')"
    )


_SW = "WITH sw AS (SELECT list(word) AS words FROM stop_words)"

CORPUS_TERM_COUNTS_SQL = f"""
{_SW},
f AS (SELECT export_file, line_no, {_final_text_sql()} AS final_text FROM post_exports, sw),
t AS (SELECT export_file, line_no, unnest(string_split(final_text, ' ')) AS term FROM f
      WHERE final_text <> '')
SELECT term, count(*) AS occurrences, count(DISTINCT (export_file, line_no)) AS posts FROM t GROUP BY term
"""

_SUBJECT_TAG_SQL = """
CASE WHEN sentiment_text IS NULL THEN NULL
     WHEN contains(lower(sentiment_text), 'protest') OR contains(lower(sentiment_text), 'embassy')
       OR contains(lower(sentiment_text), 'rally') THEN 'Protest/Activism'
     WHEN contains(lower(sentiment_text), 'drone') OR contains(lower(sentiment_text), 'missile')
       OR contains(lower(sentiment_text), 'attack') THEN 'Military Action'
     ELSE 'General Conflict' END
"""

TOP_TERMS_BY_TOPIC_SQL = f"""
{_SW},
f AS (SELECT {_SUBJECT_TAG_SQL} AS subject_tag, {_final_text_sql()} AS final_text
      FROM post_exports, sw WHERE sentiment_text IS NOT NULL),
t AS (SELECT subject_tag, unnest(string_split(final_text, ' ')) AS term FROM f WHERE final_text <> ''),
c AS (SELECT subject_tag, term, count(*) AS occurrences FROM t GROUP BY ALL)
SELECT subject_tag, CAST(rank AS INTEGER) AS rank, term, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_tag ORDER BY occurrences DESC, term) AS rank FROM c)
WHERE rank <= 10
"""

TOPIC_SUMMARY_SQL = f"""
{_SW},
f AS (SELECT {_SUBJECT_TAG_SQL} AS subject_tag, sentiment_text, {_final_text_sql()} AS final_text
      FROM post_exports, sw WHERE sentiment_text IS NOT NULL)
SELECT subject_tag, count(*) AS posts, count(DISTINCT sentiment_text) AS distinct_texts,
       CAST(sum(length(final_text)) AS BIGINT) AS final_chars,
       count(CASE WHEN final_text = '' THEN 1 END) AS empty_final
FROM f GROUP BY subject_tag
"""

LINK_DOMAINS_SQL = f"""
WITH l AS (SELECT export_file, line_no, unnest(regexp_extract_all(sentiment_text, '{T.LINK}')) AS link
           FROM post_exports),
d AS (SELECT export_file, line_no,
             regexp_replace(lower(regexp_extract(regexp_replace(link, '^https?://', ''), '^[^/?#:]*', 0)),
                            '^www[.]', '') AS domain FROM l)
SELECT domain, count(*) AS links, count(DISTINCT (export_file, line_no)) AS posts
FROM d WHERE domain <> '' GROUP BY domain
"""

DEDUPE_EXPORTED_POSTS_SQL = """
WITH k AS (
  SELECT *, CASE WHEN url IS NOT NULL THEN 'u' || url
                 ELSE 'x' || coalesce('v' || username, 'n') || chr(1) || coalesce('v' || created_at, 'n')
                      || chr(1) || coalesce('v' || sentiment_text, 'n') END AS ident
  FROM post_exports)
SELECT export_file, line_no, created_at, username, sentiment_text, url, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY ident ORDER BY export_file, line_no, created_at NULLS FIRST,
                                 username NULLS FIRST, sentiment_text NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY ident) AS copies
  FROM k)
WHERE rn = 1
"""

LIMIT_ROWS_SQL = "SELECT * FROM post_exports"
