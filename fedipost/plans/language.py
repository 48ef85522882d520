"""Language handling runs: detection, English filtering, translation and the cleaning runs.

The detector is fitted once per run on the labelled samples and stored as a
table before any post is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import labels as L
from fedipost.functions import text as T
from fedipost.operators import language as G
from fedipost.operators import replies as R
from fedipost.operators import statuses as S
from fedipost.operators.ordering import first_rows
from fedipost.session import fresh_dir, spread, stored, table
from fedipost.sources.keyed import KeyedTable

POST_KEY = ["export_file", "line_no"]
POST_COLUMNS = ["export_file", "line_no", "created_at", "username", "sentiment_text", "url"]


def fitted_profiles(spark: SparkSession, base: str, samples: DataFrame | None = None) -> DataFrame:
    """Profiles fitted on the language_samples table (or ``samples``), stored as a table.

    Every call fits anew, so changed samples count at once; pass the result on to
    use the same profiles in several jobs.
    """
    samples = table(spark, base, "language_samples") if samples is None else samples
    return G.store_profiles(G.fit_profiles(samples))


def fit_language_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Trigram profiles of every labelled language."""
    return G.fit_profiles(table(spark, base, "language_samples")).drop("unseen_log_prob")


def detect_language(spark: SparkSession, base: str) -> DataFrame:
    """Language label of every exported post, or 'unknown'."""
    posts = spread(table(spark, base, "post_exports"))
    return G.detect_language(posts, fitted_profiles(spark, base), POST_KEY, "sentiment_text")


def evaluate_language_detector(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy per language: fit on even sample ids, score odd ones."""
    samples = table(spark, base, "language_samples")
    train = samples.where(F.col("sample_id") % 2 == 0)
    test = spread(samples.where(F.col("sample_id") % 2 == 1))
    profiles = G.store_profiles(G.fit_profiles(train))
    labels = G.detect_language(test, profiles, ["sample_id"], "text", "predicted")
    scored = test.select("sample_id", "lang").join(labels, "sample_id")
    per_lang = scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("lang") == F.col("predicted"), 1)).alias("correct")
    )
    overall = scored.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("lang") == F.col("predicted"), 1)).alias("correct")
    ).select(F.lit("all").alias("lang"), "rows", "correct")
    return per_lang.unionByName(overall).withColumn("accuracy", F.col("correct") / F.col("rows"))


def _english(spark: SparkSession, base: str) -> DataFrame:
    posts = spread(table(spark, base, "post_exports"))
    labelled = G.with_language(posts, fitted_profiles(spark, base), POST_KEY, "sentiment_text")
    return labelled.where(F.col("_lang") == "en").drop("_lang")


def filter_language(spark: SparkSession, base: str) -> DataFrame:
    """Exported posts labelled English, columns unchanged."""
    return _english(spark, base).select(*POST_COLUMNS)


def preprocess_posts(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Default cleaning run: English rows only, optional limit, lower-cased final_text."""
    kept = first_rows(_english(spark, base), POST_KEY, n)
    return kept.select(*POST_COLUMNS, T.lowercase("sentiment_text").alias("final_text"))


def preprocess_posts_labelled(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Cleaning run with topic tags and stance labels switched on."""
    kept = first_rows(_english(spark, base), POST_KEY, n)
    labelled = R.label_stance(kept, table(spark, base, "stance_replies"))
    return labelled.select(
        *POST_COLUMNS,
        L.subject_tag("sentiment_text").alias("subject_tag"),
        "stance_category",
        T.lowercase("sentiment_text").alias("final_text"),
    )


def translated_posts(spark: SparkSession, base: str, replies: DataFrame | None = None) -> DataFrame:
    """Posts with their label and, for non-English text, the stored translation.

    ``replies`` are those of the translation service, by default all in its table.
    """
    posts = spread(table(spark, base, "post_exports"))
    labelled = G.with_language(posts, fitted_profiles(spark, base), POST_KEY, "sentiment_text", "lang")
    cache = R.translations(table(spark, base, "translation_replies") if replies is None else replies).withColumnRenamed("translated", "_translation")
    wants = (F.col("lang") != "en") & F.col("sentiment_text").isNotNull()
    keyed = labelled.withColumn("_key", F.when(wants, L.text_key("sentiment_text")))
    joined = R.join_by_request(keyed, cache, "_key")
    return joined.select(
        *[c for c in POST_COLUMNS if c != "sentiment_text"],
        "lang",
        F.col("sentiment_text").alias("original_text"),
        F.coalesce("_translation", "sentiment_text").alias("sentiment_text"),
        F.col("_translation").isNotNull().alias("translated"),
    )


def translate_posts(spark: SparkSession, base: str, path: str | None = None, pending_path: str | None = None) -> DataFrame:
    """Every post, non-English text replaced by its stored translation when there is one.

    Replies are merged into the cache under ``path`` before they are used, and each distinct
    text still to be sent is written once to ``pending_path`` (both are new folders by default).
    """
    cache = KeyedTable(spark, path or fresh_dir(spark, "translation-cache"), R.TRANSLATION_REPLY_SCHEMA, ("request_key",))
    cache.merge(table(spark, base, "translation_replies"), DataFrame.distinct)
    t = stored(translated_posts(spark, base, cache.rows()), "translated-posts")
    missing = t.where((F.col("lang") != "en") & F.col("original_text").isNotNull() & ~F.col("translated"))
    requests = missing.select(L.text_key("original_text").alias("request_key"), F.col("original_text").alias("source_text"))
    R.pending_requests(requests, cache.rows(), "source_text").write.parquet(pending_path or fresh_dir(spark, "pending-translations"))
    return t.select("export_file", "line_no", "lang", "original_text", "sentiment_text", "translated")


def preprocess_posts_translate(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Cleaning run in translate mode: nothing dropped, final_text from the translated text."""
    t = first_rows(translated_posts(spark, base), POST_KEY, n)
    return t.select(*POST_COLUMNS, "original_text", T.lowercase("sentiment_text").alias("final_text"))


def pending_translation_requests(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-English texts that still lack a successful translation."""
    posts = spread(table(spark, base, "post_exports")).where(F.col("sentiment_text").isNotNull())
    labelled = G.with_language(posts, fitted_profiles(spark, base), POST_KEY, "sentiment_text", "lang")
    requests = labelled.where(F.col("lang") != "en").select(
        L.text_key("sentiment_text").alias("request_key"), F.col("sentiment_text").alias("source_text")
    )
    replies = table(spark, base, "translation_replies").select(*R.TRANSLATION_REPLY_COLUMNS)
    return R.pending_requests(requests, replies, "source_text")


def language_mix(spark: SparkSession, base: str) -> DataFrame:
    """Statuses per timeline and detected language, with agreement of the declared language."""
    cur = S.current_with_timeline(table(spark, base, "statuses"))
    labels = G.detect_language(
        cur.select("id", T.strip_markup("content").alias("text")), fitted_profiles(spark, base), ["id"], "text"
    )
    rows = cur.select("id", "instance", "hashtag", "language").join(labels, "id")
    return rows.groupBy("instance", "hashtag", "lang").agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count(F.when(F.col("language") == F.col("lang"), 1)).alias("declared_agree"),
        F.count(F.when(F.col("language").isNull(), 1)).alias("declared_null"),
    )


# ---------------------------------------------------------------------------
# Check queries in DuckDB SQL over the same tables.

_GRAMS_SQL = """
SELECT {key}, {lang} AS lang, substring(p, i, 3) AS gram
FROM (SELECT {key}, {lang}, ' ' || lower(unnest(regexp_extract_all({text}, '\\p{{L}}+'))) || ' ' AS p
      FROM {src}) w,
     generate_series(1, length(p) - 2) s(i)
"""

_PROFILES_SQL = """
g AS ({grams}),
c AS (SELECT lang, gram, count(*) AS count FROM g GROUP BY lang, gram),
v AS (SELECT count(DISTINCT gram) AS v FROM c),
t AS (SELECT lang, sum(count) AS total FROM c GROUP BY lang),
prof AS (SELECT c.lang, c.gram, c.count,
                CAST(round(1000 * ln((c.count + 1) / (t.total + v.v)), 0) AS BIGINT) AS log_prob,
                CAST(round(1000 * ln(1 / (t.total + v.v)), 0) AS BIGINT) AS unseen
         FROM c JOIN t USING (lang), v)
"""


def _profiles_sql(where: str = "") -> str:
    src = f"(SELECT * FROM language_samples {where})"
    grams = _GRAMS_SQL.format(key="sample_id", lang="lang", text="text", src=src)
    return _PROFILES_SQL.format(grams=grams)


def _detect_sql(key: str, text: str, src: str) -> str:
    grams = _GRAMS_SQL.format(key=key, lang="NULL", text=text, src=src)
    return f"""
pg AS ({grams}),
n AS (SELECT {key}, count(*) AS n FROM pg GROUP BY {key}),
hits AS (SELECT pg.{key}, prof.lang, sum(prof.log_prob - prof.unseen) AS d, count(*) AS m
         FROM pg JOIN prof ON pg.gram = prof.gram GROUP BY pg.{key}, prof.lang),
langs AS (SELECT DISTINCT lang, unseen FROM prof),
matched AS (SELECT {key}, sum(m) AS m FROM hits GROUP BY {key}),
scores AS (SELECT n.{key}, langs.lang, n.n * langs.unseen + coalesce(h.d, 0) AS score
           FROM n CROSS JOIN langs LEFT JOIN hits h ON h.{key} = n.{key} AND h.lang = langs.lang),
best AS (SELECT {key}, arg_min(lang, (-score, lang)) AS lang FROM scores GROUP BY {key}),
labels AS (SELECT s.{key}, CASE WHEN coalesce(m.m, 0) > 0 THEN b.lang ELSE 'unknown' END AS lang
           FROM (SELECT {key} FROM {src}) s LEFT JOIN best b USING ({key}) LEFT JOIN matched m USING ({key}))
"""


FIT_LANGUAGE_PROFILES_SQL = "WITH " + _profiles_sql() + "SELECT lang, gram, count, log_prob FROM prof"

_POST_SRC = "(SELECT export_file || chr(1) || line_no AS k, * FROM post_exports)"

DETECT_LANGUAGE_SQL = (
    "WITH "
    + _profiles_sql()
    + ","
    + _detect_sql("k", "sentiment_text", _POST_SRC)
    + f"""
SELECT p.export_file, p.line_no, l.lang FROM {_POST_SRC} p JOIN labels l USING (k)
"""
)

EVALUATE_LANGUAGE_DETECTOR_SQL = (
    "WITH "
    + _profiles_sql("WHERE sample_id % 2 = 0")
    + ","
    + _detect_sql("sample_id", "text", "(SELECT * FROM language_samples WHERE sample_id % 2 = 1)")
    + """,
sc AS (SELECT s.lang, l.lang AS predicted FROM language_samples s JOIN labels l USING (sample_id))
SELECT lang, count(*) AS rows, count(CASE WHEN lang = predicted THEN 1 END) AS correct,
       count(CASE WHEN lang = predicted THEN 1 END) / count(*) AS accuracy FROM sc GROUP BY lang
UNION ALL
SELECT 'all', count(*), count(CASE WHEN lang = predicted THEN 1 END),
       count(CASE WHEN lang = predicted THEN 1 END) / count(*) FROM sc
"""
)

_LABELLED_POSTS_SQL = (
    "WITH "
    + _profiles_sql()
    + ","
    + _detect_sql("k", "sentiment_text", _POST_SRC)
    + f""",
lp AS (SELECT p.*, l.lang AS detected FROM {_POST_SRC} p JOIN labels l USING (k))
"""
)

FILTER_LANGUAGE_SQL = (
    _LABELLED_POSTS_SQL
    + "SELECT export_file, line_no, created_at, username, sentiment_text, url FROM lp WHERE detected = 'en'"
)

PREPROCESS_POSTS_SQL = (
    _LABELLED_POSTS_SQL
    + """SELECT export_file, line_no, created_at, username, sentiment_text, url, lower(sentiment_text) AS final_text
FROM lp WHERE detected = 'en'"""
)

_TRANSLATED_SQL = (
    _LABELLED_POSTS_SQL
    + """,
ok AS (SELECT request_key, translated FROM (
         SELECT *, row_number() OVER (PARTITION BY request_key
                                      ORDER BY replied_at DESC, translated NULLS FIRST, detected_source NULLS FIRST) rn
         FROM (SELECT DISTINCT * FROM translation_replies)
         WHERE error IS NULL AND translated IS NOT NULL) WHERE rn = 1),
tp AS (SELECT lp.*, ok.translated AS tr,
              (ok.request_key IS NOT NULL) AS hit
       FROM lp LEFT JOIN ok ON ok.request_key =
            CASE WHEN lp.detected <> 'en' AND lp.sentiment_text IS NOT NULL THEN sha256(lp.sentiment_text) END)
"""
)

TRANSLATE_POSTS_SQL = (
    _TRANSLATED_SQL
    + """SELECT export_file, line_no, detected AS lang, sentiment_text AS original_text,
       CASE WHEN hit THEN tr ELSE sentiment_text END AS sentiment_text, hit AS translated FROM tp"""
)

PREPROCESS_POSTS_TRANSLATE_SQL = (
    _TRANSLATED_SQL
    + """SELECT export_file, line_no, created_at, username,
       CASE WHEN hit THEN tr ELSE sentiment_text END AS sentiment_text, url,
       sentiment_text AS original_text, lower(CASE WHEN hit THEN tr ELSE sentiment_text END) AS final_text
FROM tp"""
)

PENDING_TRANSLATION_REQUESTS_SQL = (
    _LABELLED_POSTS_SQL
    + """,
req AS (SELECT sha256(sentiment_text) AS request_key, sentiment_text FROM lp
        WHERE sentiment_text IS NOT NULL AND detected <> 'en'),
k AS (SELECT request_key, any_value(sentiment_text) AS source_text, count(*) AS posts FROM req GROUP BY request_key),
d AS (SELECT DISTINCT * FROM translation_replies),
okk AS (SELECT DISTINCT request_key FROM d WHERE error IS NULL),
bad AS (SELECT request_key, count(*) AS failed_attempts,
               arg_min(error, (-epoch_us(replied_at), error)) AS last_error
        FROM d WHERE error IS NOT NULL GROUP BY request_key)
SELECT k.request_key, k.source_text, k.posts, coalesce(bad.failed_attempts, 0) AS failed_attempts, bad.last_error
FROM k LEFT JOIN bad USING (request_key)
WHERE k.request_key NOT IN (SELECT request_key FROM okk)
"""
)


def translation_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per detected non-English language: posts, distinct texts and how many have a stored translation.

    Sizes the next translation batch: texts without a success are what a rerun sends.
    """
    t = translated_posts(spark, base).where(F.col("original_text").isNotNull() & (F.col("lang") != "en"))
    return t.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct(F.unhex(F.sha2("original_text", 256))).alias("distinct_texts"),
        F.count(F.when(F.col("translated"), 1)).alias("translated_posts"),
    ).withColumn("share_translated", F.col("translated_posts") / F.col("posts"))


TRANSLATION_COVERAGE_SQL = (
    _TRANSLATED_SQL
    + """SELECT detected AS lang, count(*) AS posts, count(DISTINCT sentiment_text) AS distinct_texts,
       count(CASE WHEN hit THEN 1 END) AS translated_posts,
       count(CASE WHEN hit THEN 1 END) / count(*) AS share_translated
FROM tp WHERE sentiment_text IS NOT NULL AND detected <> 'en' GROUP BY detected"""
)


def _labelled_run_sql() -> str:
    from fedipost.plans.replies import _RESOLVED_STANCE_SQL, _SUBJECT_TAG_SQL

    stance = _RESOLVED_STANCE_SQL.strip()[len("WITH"):]
    return (
        _LABELLED_POSTS_SQL
        + ","
        + stance
        + f"""
SELECT lp.export_file, lp.line_no, lp.created_at, lp.username, lp.sentiment_text, lp.url,
       {_SUBJECT_TAG_SQL} AS subject_tag, r.stance_category, lower(lp.sentiment_text) AS final_text
FROM lp LEFT JOIN resolved r
  ON r.model = 'stance-model-a'
 AND r.request_key = sha256('stance-model-a' || chr(10) || substring(lp.sentiment_text, 1, 500))
WHERE lp.detected = 'en'
"""
    )


PREPROCESS_POSTS_LABELLED_SQL = _labelled_run_sql()


def _language_mix_sql() -> str:
    from fedipost.plans.timelines import _CURRENT_SQL, STRIPPED_SQL

    cur = f"cur AS (SELECT id, instance, hashtag, language, {STRIPPED_SQL} AS text FROM ({_CURRENT_SQL}))"
    return (
        "WITH "
        + _profiles_sql()
        + ", "
        + cur
        + ","
        + _detect_sql("id", "text", "cur")
        + """
SELECT c.instance, c.hashtag, l.lang, count(*) AS statuses,
       count(CASE WHEN c.language = l.lang THEN 1 END) AS declared_agree,
       count(CASE WHEN c.language IS NULL THEN 1 END) AS declared_null
FROM cur c JOIN labels l USING (id)
GROUP BY c.instance, c.hashtag, l.lang
"""
    )


LANGUAGE_MIX_SQL = _language_mix_sql()
