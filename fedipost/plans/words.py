"""Token-level jobs over exported posts: tokens, tags, lemmas and emoji."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import text as T
from fedipost.operators import tokens as K
from fedipost.operators.emojis import EmojiTable, convert_by_join, emoji_spans
from fedipost.plans.corpus import count_values
from fedipost.session import spread, table

POST_KEY = ["export_file", "line_no"]


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return spread(table(spark, base, "post_exports"))


def _join_vocab(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    # Tokens aren't sorted for this join, so a frequent word's rows never fill a task's memory.
    return tokens.join(vocab.hint("shuffle_hash"), "token", "left")


def tokenize_posts(spark: SparkSession, base: str) -> DataFrame:
    """One row per word, clitic or punctuation token of each post."""
    return K.tokenize(_posts(spark, base), POST_KEY, "sentiment_text")


def tag_parts_of_speech(spark: SparkSession, base: str) -> DataFrame:
    """Every token with its Treebank tag from the lexicon or the suffix rules."""
    tokens = K.tokenize(_posts(spark, base), POST_KEY, "sentiment_text")
    vocab = K.tag_vocabulary(tokens, table(spark, base, "tag_lexicon")).select("token", "tag")
    return _join_vocab(tokens, vocab).select(*POST_KEY, "pos", "token", "tag")


def map_word_class(spark: SparkSession, base: str) -> DataFrame:
    """Word class of every tag_lexicon entry."""
    lex = table(spark, base, "tag_lexicon")
    return lex.select("word", "tag", K.word_class("tag").alias("word_class"))


def lemmatize(rows: DataFrame, key_cols: list[str], text_col: str, lexicon: DataFrame,
              exceptions: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``key_cols`` and the lemmatized text: tokens tagged, classed, lemmatized and rejoined."""
    src = rows.select(*key_cols, K.token_array(text_col).alias("_tokens"), F.col(text_col).isNull().alias("_null"))
    tokens = src.select(*key_cols, "_null", F.posexplode_outer("_tokens").alias("pos", "token"))
    vocab = K.lemma_vocabulary(K.tag_vocabulary(tokens, lexicon), exceptions, lemmas).select("token", "lemma")
    joined = _join_vocab(tokens, vocab)
    return K.reassemble(joined, key_cols, "lemma", "_null")


def lemmatize_posts(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased post text with every token replaced by its lemma."""
    posts = _posts(spark, base).select(*POST_KEY, T.lowercase("sentiment_text").alias("text"))
    return lemmatize(
        posts, POST_KEY, "text", table(spark, base, "tag_lexicon"),
        table(spark, base, "lemma_exceptions"), table(spark, base, "lemmas"),
    )


def convert_emojis(spark: SparkSession, base: str) -> DataFrame:
    """Post text with known emoji replaced by their names between colons."""
    names = table(spark, base, "emoji_names")
    if not EmojiTable.fits(names):
        return convert_by_join(_posts(spark, base), POST_KEY, "sentiment_text", names)
    emojis = EmojiTable.from_frame(names)
    return _posts(spark, base).select(*POST_KEY, emojis.convert("sentiment_text").alias("result"))


def emoji_usage(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and posts of each known emoji."""
    names = table(spark, base, "emoji_names")
    posts = _posts(spark, base)
    if EmojiTable.fits(names):
        rows = posts.select(EmojiTable.from_frame(names).found("sentiment_text").alias("found"))
    else:
        spans = emoji_spans(posts, POST_KEY, "sentiment_text", names)
        rows = spans.select(F.transform("spans", lambda sp: sp["emoji"]).alias("found"))
    counts = count_values(rows, "found", "emoji", "occurrences")
    return counts.join(names.select("emoji", "name"), "emoji").select(
        "emoji", "name", "occurrences", "posts"
    )


# ---------------------------------------------------------------------------
# Check queries in DuckDB SQL over the same tables.

MAP_WORD_CLASS_SQL = """
SELECT word, tag, CASE WHEN starts_with(tag, 'J') THEN 'a' WHEN starts_with(tag, 'V') THEN 'v'
                       WHEN starts_with(tag, 'R') THEN 'r' ELSE 'n' END AS word_class
FROM tag_lexicon
"""


def _emoji_pattern_sql() -> str:
    """The piece pattern of convert_emojis, built in SQL from the emoji table."""
    return """
WITH e AS (SELECT emoji, name FROM emoji_names WHERE emoji IS NOT NULL AND emoji <> ''),
alt AS (SELECT string_agg(emoji, '|' ORDER BY length(emoji) DESC, emoji) AS a,
               string_agg(DISTINCT left(emoji, 1), '') AS starts,
               map_from_entries(list((emoji, name))) AS names FROM e),
pc AS (SELECT p.export_file, p.line_no, p.sentiment_text,
              regexp_extract_all(p.sentiment_text, '(?s)(?:' || alt.a || ')|[^' || alt.starts || ']+|.') AS pieces,
              alt.names
       FROM post_exports p, alt)
"""


CONVERT_EMOJIS_SQL = (
    _emoji_pattern_sql()
    + """
SELECT export_file, line_no,
       CASE WHEN sentiment_text IS NULL THEN NULL ELSE
         array_to_string(list_transform(pieces, lambda x: coalesce(':' || names[x] || ':', x)), '') END AS result
FROM pc
"""
)

EMOJI_USAGE_SQL = (
    _emoji_pattern_sql()
    + """,
u AS (SELECT export_file, line_no, unnest(pieces) AS emoji FROM pc)
SELECT u.emoji, e.name, count(*) AS occurrences, count(DISTINCT (u.export_file, u.line_no)) AS posts
FROM u JOIN e USING (emoji) GROUP BY u.emoji, e.name
"""
)


def emoji_usage_by_topic(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences and posts of each known emoji per topic label of the post."""
    from fedipost.functions import labels as L

    names = table(spark, base, "emoji_names")
    posts = _posts(spark, base).where(F.col("sentiment_text").isNotNull())
    if EmojiTable.fits(names):
        found = posts.select(
            L.subject_tag("sentiment_text").alias("subject_tag"),
            EmojiTable.from_frame(names).found("sentiment_text").alias("found"),
        )
    else:
        spans = emoji_spans(posts, POST_KEY, "sentiment_text", names)
        found = posts.select(*POST_KEY, L.subject_tag("sentiment_text").alias("subject_tag")).join(
            spans, POST_KEY
        ).select("subject_tag", F.transform("spans", lambda sp: sp["emoji"]).alias("found"))
    tagged = F.concat(
        F.transform("found", lambda v: F.struct(v.alias("v"), F.lit(1).alias("occ"), F.lit(0).alias("row"))),
        F.transform(F.array_distinct("found"), lambda v: F.struct(v.alias("v"), F.lit(0).alias("occ"),
                                                                   F.lit(1).alias("row"))),
    )
    rows = found.select("subject_tag", F.explode(tagged).alias("e"))
    counts = rows.groupBy("subject_tag", F.col("e.v").alias("emoji")).agg(
        F.sum("e.occ").cast("bigint").alias("occurrences"), F.sum("e.row").cast("bigint").alias("posts")
    )
    return counts.join(names.select("emoji", "name"), "emoji").select(
        "subject_tag", "emoji", "name", "occurrences", "posts"
    )


EMOJI_USAGE_BY_TOPIC_SQL = (
    _emoji_pattern_sql()
    + """,
u AS (SELECT export_file, line_no,
             CASE WHEN contains(lower(sentiment_text), 'protest') OR contains(lower(sentiment_text), 'embassy')
                    OR contains(lower(sentiment_text), 'rally') THEN 'Protest/Activism'
                  WHEN contains(lower(sentiment_text), 'drone') OR contains(lower(sentiment_text), 'missile')
                    OR contains(lower(sentiment_text), 'attack') THEN 'Military Action'
                  ELSE 'General Conflict' END AS subject_tag,
             unnest(pieces) AS emoji FROM pc WHERE sentiment_text IS NOT NULL)
SELECT u.subject_tag, u.emoji, e.name, count(*) AS occurrences, count(DISTINCT (u.export_file, u.line_no)) AS posts
FROM u JOIN e USING (emoji) GROUP BY u.subject_tag, u.emoji, e.name
"""
)
