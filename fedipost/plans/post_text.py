"""Per-row cleaning and labelling jobs over exported posts and raw statuses.

Each job reads its tables from ``base``, applies one ``fedipost.functions``
expression and keeps the row key, so the plan is a scan, one generated
projection and nothing else: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T
from fedipost.session import bounded_rows, fresh_dir, spread, table

POST_KEY = ["export_file", "line_no"]
STATUS_KEY = ["id", "hashtag", "fetched_at"]


def load_stop_words(stop_words: DataFrame) -> list[str]:
    """The stop-word list as Python strings, with an explicit size bound."""
    return [r[0] for r in bounded_rows(stop_words.select("word").where(F.col("word").isNotNull()))]


def remove_stopwords_by_join(rows: DataFrame, key_cols: list[str], text_col: str, stop_words: DataFrame) -> DataFrame:
    """``key_cols`` and ``result``: stop words dropped through a join, for lists too large to inline.

    Tokens are exploded per row, anti-joined on their lower-case form and
    rejoined in order; rows with no kept token give '' and null text gives null.
    """
    from fedipost.operators.tokens import reassemble

    prepared = rows.select(*key_cols, F.col(text_col).isNull().alias("_null"), T.space_tokens(text_col).alias("_t"))
    tokens = prepared.select(*key_cols, "_null", F.posexplode_outer("_t").alias("pos", "token"))
    listed = stop_words.select(F.lower("word").alias("_w")).distinct().withColumn("_stop", F.lit(True))
    joined = tokens.join(listed, F.lower(tokens["token"]) == listed["_w"], "left")
    kept = joined.withColumn("token", F.when(F.col("_stop").isNull(), F.col("token")))
    return reassemble(kept, key_cols, "token", "_null")


def drop_stop_words(rows: DataFrame, text_col: str, stop_words: DataFrame) -> DataFrame:
    """``rows`` with the stop words dropped from ``text_col``, for a list of any size.

    A list too large to inline is joined to the tokens.  The rows are then written with a
    number each, so that repeated rows stay apart.
    """
    try:
        return rows.withColumn(text_col, T.remove_stopwords(text_col, load_stop_words(stop_words)))
    except ValueError:
        path = fresh_dir(rows.sparkSession, "numbered-rows")
    rows.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = rows.sparkSession.read.parquet(path)
    cleaned = remove_stopwords_by_join(numbered, ["_row"], text_col, stop_words)
    return numbered.drop(text_col).join(cleaned.withColumnRenamed("result", text_col), "_row").select(rows.columns)


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return spread(table(spark, base, "post_exports"))


def _post_step(spark: SparkSession, base: str, fn) -> DataFrame:
    return _posts(spark, base).select(*POST_KEY, fn(F.col("sentiment_text")).alias("result"))


def strip_markup(spark: SparkSession, base: str) -> DataFrame:
    """Status content with markup tags removed, as done at collection."""
    s = spread(table(spark, base, "statuses"))
    return s.select(*STATUS_KEY, T.strip_markup("content").alias("result"))


def flatten_newlines(spark: SparkSession, base: str) -> DataFrame:
    """Stripped status content with line feeds flattened and ends trimmed."""
    s = spread(table(spark, base, "statuses"))
    return s.select(*STATUS_KEY, T.flatten_newlines(T.strip_markup("content")).alias("result"))


def remove_artifacts(spark: SparkSession, base: str) -> DataFrame:
    return _post_step(spark, base, T.remove_artifacts)


def remove_urls(spark: SparkSession, base: str) -> DataFrame:
    return _post_step(spark, base, T.remove_urls)


def remove_html_tags(spark: SparkSession, base: str) -> DataFrame:
    return _post_step(spark, base, T.remove_html_tags)


def remove_social_tags(spark: SparkSession, base: str) -> DataFrame:
    return _post_step(spark, base, T.remove_social_tags)


def remove_numbers(spark: SparkSession, base: str) -> DataFrame:
    return _post_step(spark, base, T.remove_numbers)


def remove_punctuation(spark: SparkSession, base: str) -> DataFrame:
    return _post_step(spark, base, T.remove_punctuation)


def normalize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    return _post_step(spark, base, T.normalize_whitespace)


def lowercase_text(spark: SparkSession, base: str) -> DataFrame:
    return _post_step(spark, base, T.lowercase)


def remove_stopwords(spark: SparkSession, base: str, words: list[str] | None = None) -> DataFrame:
    """Stop words dropped from the uncleaned text; default list: the stop_words table."""
    if words is not None:
        return _post_step(spark, base, lambda c: T.remove_stopwords(c, words))
    posts = _posts(spark, base).select(*POST_KEY, F.col("sentiment_text").alias("result"))
    return drop_stop_words(posts, "result", table(spark, base, "stop_words"))


def clean_text_patterns(spark: SparkSession, base: str, skip: tuple[str, ...] = ()) -> DataFrame:
    """The pattern chain, lower-casing and stop-word removal as final_text."""
    chain = _posts(spark, base).select(*POST_KEY, T.clean_patterns("sentiment_text", None, skip).alias("final_text"))
    return chain if "remove_stopwords" in skip else drop_stop_words(chain, "final_text", table(spark, base, "stop_words"))


def subject_tags(spark: SparkSession, base: str) -> DataFrame:
    """Topic label of each exported post from its uncleaned text."""
    return table(spark, base, "post_exports").select(
        *POST_KEY, L.subject_tag("sentiment_text").alias("subject_tag")
    )


def stance_prompts(
    spark: SparkSession,
    base: str,
    model: str = L.DEFAULT_STANCE_MODEL,
    template: str = L.DEFAULT_STANCE_TEMPLATE,
) -> DataFrame:
    """One stance request per exported post, keyed by model and text head."""
    return table(spark, base, "post_exports").select(
        *POST_KEY,
        L.stance_request_key("sentiment_text", model).alias("request_key"),
        L.stance_request_text("sentiment_text", template).alias("request_text"),
    )


# Check queries in DuckDB SQL over the same tables.  The regular expressions
# are the ones above; DuckDB needs the 'g' flag to replace every match.
def _replace_sql(pattern: str) -> str:
    return (
        "SELECT export_file, line_no, "
        f"regexp_replace(sentiment_text, '{pattern}', '', 'g') AS result FROM post_exports"
    )


REMOVE_ARTIFACTS_SQL = _replace_sql(T.ARTIFACTS)
REMOVE_URLS_SQL = _replace_sql(T.LINK)
REMOVE_HTML_TAGS_SQL = _replace_sql(T.HTML_TAG)
REMOVE_SOCIAL_TAGS_SQL = _replace_sql(T.SOCIAL_TAG)
REMOVE_NUMBERS_SQL = _replace_sql(T.DIGITS)
REMOVE_PUNCTUATION_SQL = _replace_sql(T.PUNCTUATION)
NORMALIZE_WHITESPACE_SQL = (
    "SELECT export_file, line_no, "
    f"trim(regexp_replace(sentiment_text, '{T.SPACE_RUN}', ' ', 'g'), ' ') AS result FROM post_exports"
)
LOWERCASE_TEXT_SQL = "SELECT export_file, line_no, lower(sentiment_text) AS result FROM post_exports"
STRIP_MARKUP_SQL = (
    "SELECT id, hashtag, fetched_at, "
    f"regexp_replace(content, '{T.MARKUP_TAG}', '', 'g') AS result FROM statuses"
)
FLATTEN_NEWLINES_SQL = (
    "SELECT id, hashtag, fetched_at, regexp_replace(replace("
    f"regexp_replace(content, '{T.MARKUP_TAG}', '', 'g'), chr(10), ' '), '{T.EDGE_SPACE}', '', 'g') "
    "AS result FROM statuses"
)
REMOVE_STOPWORDS_SQL = f"""
WITH sw AS (SELECT list(word) AS words FROM stop_words)
SELECT export_file, line_no,
       array_to_string(list_filter(regexp_extract_all(sentiment_text, '{T.NON_SPACE}'),
                                   lambda w: NOT list_contains(sw.words, lower(w))), ' ') AS result
FROM post_exports, sw
"""


def _chain_sql(col: str) -> str:
    out = col
    for pattern in (T.ARTIFACTS, T.LINK, T.HTML_TAG, T.SOCIAL_TAG, T.DIGITS, T.PUNCTUATION):
        out = f"regexp_replace({out}, '{pattern}', '', 'g')"
    out = f"lower(trim(regexp_replace({out}, '{T.SPACE_RUN}', ' ', 'g'), ' '))"
    return out


CLEAN_TEXT_PATTERNS_SQL = f"""
WITH sw AS (SELECT list(word) AS words FROM stop_words)
SELECT export_file, line_no,
       array_to_string(list_filter(regexp_extract_all({_chain_sql('sentiment_text')}, '{T.NON_SPACE}'),
                                   lambda w: NOT list_contains(sw.words, lower(w))), ' ') AS final_text
FROM post_exports, sw
"""

SUBJECT_TAGS_SQL = """
SELECT export_file, line_no,
       CASE WHEN sentiment_text IS NULL THEN NULL
            WHEN contains(lower(sentiment_text), 'protest') OR contains(lower(sentiment_text), 'embassy')
              OR contains(lower(sentiment_text), 'rally') THEN 'Protest/Activism'
            WHEN contains(lower(sentiment_text), 'drone') OR contains(lower(sentiment_text), 'missile')
              OR contains(lower(sentiment_text), 'attack') THEN 'Military Action'
            ELSE 'General Conflict' END AS subject_tag
FROM post_exports
"""

STANCE_PROMPTS_SQL = """
SELECT export_file, line_no,
       sha256('stance-model-a' || chr(10) || substring(sentiment_text, 1, 500)) AS request_key,
       'Analyze the post stance: ''Pro-Iran'', ''Anti-Iran'', or ''Neutral''. Return only the label.'
         || chr(10) || chr(10) || 'Post: ' || substring(sentiment_text, 1, 500) AS request_text
FROM post_exports
"""
