"""The configurable cleaning run: language handling, limit, cleaning steps, labels, output.

``CleanOptions`` holds the eleven optional steps; whatever order they are
given in, they run in one fixed order.  The column steps fuse into one
projection; the dictionary steps (spelling, lemmas) are token jobs keyed by
the post, chained on their results.  ``preprocess`` builds the whole run as
one plan, and ``run_csv`` reads post CSV files and writes the result CSV.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T
from fedipost.operators import language as G
from fedipost.operators import replies as R
from fedipost.operators.emojis import EmojiTable, convert_by_join
from fedipost.operators.ordering import first_rows
from fedipost.operators.spelling import word_tokens
from fedipost.plans.post_text import drop_stop_words
from fedipost.plans.word_map import apply_map, map_words, repaired_words, split_joined
from fedipost.plans.words import lemmatize
from fedipost.session import path_exists, spread, stored, table
from fedipost.sources.csv import read_posts_csv, write_csv_folder

POST_KEY = ["export_file", "line_no"]


@dataclass(frozen=True)
class CleanOptions:
    """Optional cleaning steps, all off by default; lower-casing always runs."""

    convert_emojis: bool = False
    remove_artifacts: bool = False
    remove_urls: bool = False
    remove_html_tags: bool = False
    remove_social_tags: bool = False
    remove_numbers: bool = False
    remove_punctuation: bool = False
    normalize_whitespace: bool = False
    fix_spelling: bool = False
    remove_stopwords: bool = False
    lemmatize: bool = False

    @classmethod
    def all_on(cls) -> "CleanOptions":
        return cls(**{f.name: True for f in fields(cls)})


@dataclass(frozen=True)
class Resources:
    """Word lists and dictionaries the optional steps join to."""

    emoji_names: DataFrame | None = None
    term_frequencies: DataFrame | None = None
    stop_words: DataFrame | None = None
    tag_lexicon: DataFrame | None = None
    lemma_exceptions: DataFrame | None = None
    lemmas: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, base: str) -> "Resources":
        return cls(*(table(spark, base, n) for n in (
            "emoji_names", "term_frequencies", "stop_words", "tag_lexicon", "lemma_exceptions", "lemmas")))


def _clean_patterns(rows: DataFrame, options: CleanOptions, resources: Resources, key_cols, text_col: str) -> DataFrame:
    """``key_cols`` and ``final_text`` after the chosen pattern steps and lower-casing."""
    c = F.col(text_col)
    if options.convert_emojis:
        if EmojiTable.fits(resources.emoji_names):
            c = EmojiTable.from_frame(resources.emoji_names).convert(c)
        else:
            rows = convert_by_join(rows, list(key_cols), text_col, resources.emoji_names).withColumnRenamed(
                "result", text_col
            )
    for name, step in T.PATTERN_STEPS:
        if getattr(options, name):
            c = step(c)
    return rows.select(*key_cols, T.lowercase(c).alias("final_text"))


def _word_map(words: DataFrame, options: CleanOptions, resources: Resources) -> DataFrame:
    return map_words(
        words,
        resources.term_frequencies,
        resources.stop_words if options.remove_stopwords else None,
        (resources.tag_lexicon, resources.lemma_exceptions, resources.lemmas) if options.lemmatize else None,
    )


def clean_text(
    rows: DataFrame, options: CleanOptions, resources: Resources, key_cols=POST_KEY, text_col="sentiment_text"
) -> DataFrame:
    """``key_cols`` and ``final_text``: the chosen steps applied in the fixed order.

    With spelling on, the steps after it are looked up word by word in one map.
    """
    out = _clean_patterns(rows, options, resources, key_cols, text_col)
    if options.fix_spelling:
        words = stored(repaired_words(out, key_cols, "final_text", resources.term_frequencies), "repaired-words")
        return apply_map(words, key_cols, _word_map(words, options, resources)).withColumnRenamed("result", "final_text")
    if options.remove_stopwords:
        out = drop_stop_words(out, "final_text", resources.stop_words)
    if options.lemmatize:
        out = lemmatize(
            out, key_cols, "final_text", resources.tag_lexicon, resources.lemma_exceptions, resources.lemmas
        ).withColumnRenamed("result", "final_text")
    return out


@dataclass(frozen=True)
class RunConfig:
    """Options of a cleaning run."""

    lang_mode: str = "drop"  # 'drop', 'translate' or 'keep'
    limit: int | None = None
    options: CleanOptions = CleanOptions()
    extract_tags: bool = False
    stance_model: str | None = None
    keep_original: bool = False


@dataclass(frozen=True)
class ReplyLog:
    """Where the replies of a service are stored, and the function that asks it for more.

    ``service`` gets a pandas frame of requests and returns their replies (see
    ``operators.replies.call_service``).  Without one, stored replies alone decide.
    """

    path: str
    service: R.BatchFn | None = None
    parallel_calls: int = 8

    def ask(self, requests: DataFrame, kind: str) -> None:
        """Send each distinct request without a successful reply once and store what comes back."""
        if self.service is not None:
            R.refresh_replies(requests, self.path, self.service, kind, self.parallel_calls)

    def replies(self, spark: SparkSession, kind: str) -> DataFrame:
        """All stored replies; none if the log has not been started."""
        schema = R.TRANSLATION_REPLY_SCHEMA if kind == "translation" else R.STANCE_REPLY_SCHEMA
        return spark.read.parquet(self.path) if path_exists(spark, self.path) else spark.createDataFrame([], schema)


def _with_language(posts: DataFrame, config: RunConfig, profiles: DataFrame | None) -> DataFrame:
    """Posts with the key of the translation they need, or English ones only, by the language mode."""
    if config.lang_mode == "keep":
        return posts
    if config.lang_mode not in ("drop", "translate"):
        raise ValueError(f"unknown language mode {config.lang_mode!r}")
    if profiles is None:
        raise ValueError("language handling needs fitted profiles")
    rows = G.with_language(posts, profiles, POST_KEY, "sentiment_text", "_lang")
    if config.lang_mode == "drop":
        return rows.where(F.col("_lang") == "en").drop("_lang")
    wants = (F.col("_lang") != "en") & F.col("sentiment_text").isNotNull()
    return rows.withColumn("_key", F.when(wants, L.text_key("sentiment_text"))).drop("_lang")


def _translated(rows: DataFrame, config: RunConfig, replies: DataFrame | None) -> DataFrame:
    """Rows with stored translations in place of their text, and the first ones of them if there is a limit."""
    if config.lang_mode == "translate":
        cache = R.translations(replies).withColumnRenamed("translated", "_tr")
        rows = R.join_by_request(rows, cache, "_key").withColumn("original_text", F.col("sentiment_text"))
        rows = rows.withColumn("sentiment_text", F.coalesce("_tr", "sentiment_text")).drop("_key", "_tr")
    return first_rows(rows, POST_KEY, config.limit)


def _labelled_and_cleaned(rows: DataFrame, columns: list[str], config: RunConfig, resources: Resources, replies: DataFrame | None) -> DataFrame:
    out_cols = list(columns) + (["original_text"] if config.keep_original and config.lang_mode == "translate" else [])
    if config.extract_tags:
        rows = rows.withColumn("subject_tag", L.subject_tag("sentiment_text"))
        out_cols.append("subject_tag")
    if config.stance_model:
        rows = R.label_stance(rows, replies, config.stance_model).drop("request_key")
        out_cols.append("stance_category")
    opts = config.options
    emoji_join = opts.convert_emojis and not EmojiTable.fits(resources.emoji_names)
    if not (opts.fix_spelling or opts.lemmatize or emoji_join):
        # Column steps only: one projection over the rows, no join.
        final = clean_text(rows.select("*"), opts, resources, key_cols=out_cols)
        return final.select(*out_cols, "final_text")
    cleaned = clean_text(rows.select(*POST_KEY, "sentiment_text"), opts, resources)
    return rows.join(cleaned, POST_KEY, "left").select(*out_cols, "final_text")


def preprocess(
    posts: DataFrame,
    config: RunConfig,
    resources: Resources,
    profiles: DataFrame | None = None,
    translation_replies: DataFrame | None = None,
    stance_replies: DataFrame | None = None,
) -> DataFrame:
    """The whole cleaning run over a post table with key (export_file, line_no).

    Output: the input columns unchanged, then subject_tag and stance_category
    when switched on, then final_text.  Rows left with empty text are kept.
    """
    rows = _translated(_with_language(posts, config, profiles), config, translation_replies)
    return _labelled_and_cleaned(rows, posts.columns, config, resources, stance_replies)


def run_csv(
    spark: SparkSession,
    input_root: str,
    output_path: str,
    config: RunConfig,
    resources: Resources,
    profiles: DataFrame | None = None,
    translations: ReplyLog | None = None,
    stances: ReplyLog | None = None,
    pending_path: str | None = None,
) -> DataFrame:
    """Read exported post CSV files, run the cleaning and write the result CSV (overwriting).

    A reply log with a service is first filled: translations, then stances, which are asked
    for the translated texts.  Each distinct text is sent once, and its reply stored before
    anything uses it, so a run that was stopped goes on where it was, and a rerun asks only
    for what is still missing.  The requests that stay unanswered are written to
    ``pending_path`` (service, request_key, text, posts, failed_attempts, last_error).

    Returns the result; in the CSV, empty text and null look the same.
    """
    posts = stored(read_posts_csv(spark, input_root), "posts")
    rows = _with_language(posts, config, profiles)
    pending, translation_replies, stance_replies = [], None, None

    def answered(log: ReplyLog, requests: DataFrame, kind: str, text: str) -> DataFrame:
        log.ask(requests, kind)
        replies = log.replies(spark, kind)
        open_ = R.pending_requests(requests, replies.select("request_key", "error", "replied_at"), text)
        pending.append(open_.select(F.lit(kind).alias("service"), "request_key", F.col(text).alias("text"), "posts", "failed_attempts", "last_error"))
        return replies

    if config.lang_mode == "translate":
        rows = stored(rows, "posts-by-language")
        requests = rows.where("_key IS NOT NULL").select(F.col("_key").alias("request_key"), F.col("sentiment_text").alias("source_text"))
        translation_replies = answered(translations, requests, "translation", "source_text")
    rows = stored(_translated(rows, config, translation_replies), "posts-to-clean")
    if config.stance_model:
        texts = rows.where("sentiment_text IS NOT NULL")
        requests = texts.select(
            L.stance_request_key("sentiment_text", config.stance_model).alias("request_key"), L.stance_request_text("sentiment_text").alias("request_text")
        )
        stance_replies = answered(stances, requests, "stance", "request_text")
    if pending and pending_path:
        reduce(DataFrame.unionByName, pending).write.mode("errorifexists").parquet(pending_path)
    result = stored(_labelled_and_cleaned(rows, posts.columns, config, resources, stance_replies), "cleaned-posts")
    write_csv_folder(result, output_path, overwrite=True, order_by=POST_KEY)
    return result


def refine_posts(
    spark: SparkSession,
    input_root: str,
    base: str,
    output_path: str,
    pending_path: str | None = None,
    translate: R.BatchFn | None = None,
    ask_stance: R.BatchFn | None = None,
    logs: tuple[str, str] | None = None,
) -> DataFrame:
    """The complete run over the CSV files under ``input_root``: translated, cleaned by all steps, labelled, written as CSV.

    ``base`` holds the word lists, language samples and, unless ``logs`` names other folders,
    the stored translation and stance replies.
    """
    translation_log, stance_log = logs or (f"{base}/translation_replies.parquet", f"{base}/stance_replies.parquet")
    config = RunConfig("translate", options=CleanOptions.all_on(), extract_tags=True, stance_model=L.DEFAULT_STANCE_MODEL, keep_original=True)
    profiles = G.store_profiles(G.fit_profiles(table(spark, base, "language_samples")))
    return run_csv(
        spark, input_root, output_path, config, Resources.from_tables(spark, base), profiles,
        ReplyLog(translation_log, translate), ReplyLog(stance_log, ask_stance), pending_path,
    )


def clean_text_default(spark: SparkSession, base: str) -> DataFrame:
    """clean_text with every optional step off: final_text is the lower-cased text."""
    posts = spread(table(spark, base, "post_exports"))
    return clean_text(posts, CleanOptions(), Resources.from_tables(spark, base))


def clean_text_all_steps(spark: SparkSession, base: str) -> DataFrame:
    """clean_text with all eleven optional steps switched on."""
    posts = spread(table(spark, base, "post_exports"))
    return clean_text(posts, CleanOptions.all_on(), Resources.from_tables(spark, base))


def cleaning_word_map(spark: SparkSession, base: str) -> DataFrame:
    """What the full cleaning chain makes of each distinct word of the posts, and how often it occurs."""
    options, resources = CleanOptions.all_on(), Resources.from_tables(spark, base)
    posts = _clean_patterns(spread(table(spark, base, "post_exports")), options, resources, POST_KEY, "sentiment_text")
    words = stored(repaired_words(posts, POST_KEY, "final_text", resources.term_frequencies), "repaired-words")
    return _word_map(words, options, resources).join(_word_counts(words), "word")


def split_joined_words(spark: SparkSession, base: str) -> DataFrame:
    """Run-together words of the posts with their split into dictionary terms, and how often they occur."""
    posts = spread(table(spark, base, "post_exports")).select(*POST_KEY, T.lowercase("sentiment_text").alias("text"))
    counts = stored(_word_counts(word_tokens(posts, POST_KEY, "text")), "word-counts")
    return split_joined(counts.select("word"), table(spark, base, "term_frequencies")).join(counts, "word")


def _word_counts(words: DataFrame) -> DataFrame:
    per_post = words.where(F.col("word").isNotNull()).groupBy(*POST_KEY, "word").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("word").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("posts"))


# Check query in DuckDB SQL: with every step off, final_text is the lower-cased text.
CLEAN_TEXT_DEFAULT_SQL = "SELECT export_file, line_no, lower(sentiment_text) AS final_text FROM post_exports"
