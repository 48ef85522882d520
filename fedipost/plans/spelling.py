"""Spelling jobs over lower-cased exported posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import text as T
from fedipost.operators import spelling as P
from fedipost.operators.tokens import reassemble
from fedipost.session import spread, table

POST_KEY = ["export_file", "line_no"]


def _lower_posts(spark: SparkSession, base: str) -> DataFrame:
    posts = spread(table(spark, base, "post_exports"))
    return posts.select(*POST_KEY, T.lowercase("sentiment_text").alias("text"))


def correct_spelling(rows: DataFrame, key_cols: list[str], text_col: str, terms: DataFrame) -> DataFrame:
    """``key_cols`` and ``result``: every word corrected to its best term within two edits."""
    tokens = P.word_tokens(rows, key_cols, text_col)
    return reassemble(P.apply_spelling(tokens, terms), key_cols, "word", "_null")


def repair_word_boundaries(rows: DataFrame, key_cols: list[str], text_col: str, terms: DataFrame) -> DataFrame:
    """``key_cols`` and ``result``: split words joined and run-together words split."""
    tokens = P.word_tokens(rows, key_cols, text_col)
    return reassemble(P.merge_split_words(tokens, key_cols, terms), key_cols, "word", "_null")


def fix_spelling(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased post text with each word corrected to the most frequent close term."""
    return correct_spelling(_lower_posts(spark, base), POST_KEY, "text", table(spark, base, "term_frequencies"))


def fix_word_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased post text with wrongly split and run-together words repaired."""
    return repair_word_boundaries(
        _lower_posts(spark, base), POST_KEY, "text", table(spark, base, "term_frequencies")
    )


def unknown_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words missing from the dictionary: frequency, posts and proposed correction."""
    terms = table(spark, base, "term_frequencies")
    tokens = P.word_tokens(_lower_posts(spark, base), POST_KEY, "text")
    words = tokens.where(F.col("word").isNotNull() & ~F.col("word").rlike(r"\p{N}"))
    unknown = words.join(terms.select(F.col("term").alias("word")), "word", "left_anti")
    per_post = unknown.groupBy(*POST_KEY, "word").agg(F.count(F.lit(1)).alias("n"))
    counts = per_post.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )
    fixes = P.best_corrections(counts.select("word"), terms)
    return counts.join(fixes, "word", "left").select("word", "occurrences", "posts", "correction", "distance")
