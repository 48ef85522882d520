"""Language detection as Spark jobs: fitted trigram profiles and naive Bayes scoring.

Fitting is one ``groupBy(lang, gram).count()`` over labelled samples.
Log probabilities are stored as rounded integers, so sums do not depend on
the order in which partitions add them up.

Scoring explodes each text into character trigrams, joins them to the
profile table (broadcast when its measured size allows, a shuffle join
otherwise) and sums per row and language in one aggregation whose partial
step runs right after the join, so only a handful of numbers per row cross
the shuffle.  Every row keeps at least one exploded row, so rows without
letters come out as 'unknown' without a join back to the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedipost.session import bounded_rows, fits_broadcast, fresh_dir

UNKNOWN = "unknown"
# Maximal runs of letters (category L).
LETTER_RUN = r"\p{L}+"


def text_grams(c: Column | str) -> Column:
    """Character trigrams of the lower-cased letter runs of a text, each padded with spaces."""
    c = F.col(c) if isinstance(c, str) else c
    words = F.transform(
        F.regexp_extract_all(c, F.lit(LETTER_RUN), 0), lambda w: F.concat(F.lit(" "), F.lower(w), F.lit(" "))
    )
    return F.flatten(
        F.transform(
            words,
            lambda p: F.transform(F.sequence(F.lit(1), F.char_length(p) - 2), lambda i: F.substring(p, i, 3)),
        )
    )


def fit_profiles(samples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Trigram counts and integer log probabilities per (lang, gram).

    log_prob = round(1000 * ln((count + 1) / (total + V))), with ``total`` the
    gram count of the language and ``V`` the number of distinct grams overall.
    """
    grams = samples.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.explode(text_grams(text_col)).alias("gram")
    )
    counts = grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("count"))
    vocabulary = counts.select("gram").distinct().count()
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    return counts.join(F.broadcast(totals), "lang").select(
        "lang",
        "gram",
        "count",
        F.round(
            F.lit(1000.0) * F.log((F.col("count") + 1) / (F.col("total") + F.lit(vocabulary))), 0
        ).cast("bigint").alias("log_prob"),
        F.round(F.lit(1000.0) * F.log(F.lit(1.0) / (F.col("total") + F.lit(vocabulary))), 0)
        .cast("bigint")
        .alias("unseen_log_prob"),
    )


def store_profiles(profiles: DataFrame, path: str | None = None) -> DataFrame:
    """Write fitted profiles as a table and read them back, so detection reuses one fit."""
    path = path or fresh_dir(profiles.sparkSession, "language-profiles")
    profiles.write.mode("errorifexists").parquet(path)
    return profiles.sparkSession.read.parquet(path)


def detect_language(
    rows: DataFrame,
    profiles: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    label_col: str = "lang",
) -> DataFrame:
    """``key_cols`` plus the best language of ``text_col`` for every input row.

    The label is the language with the largest sum of log probabilities over
    the text's trigrams (unseen grams score with count 0), ties to the
    smaller language code.  Null text, text without letters and text with no
    trigram known to any language give 'unknown'.
    """
    langs_rows = bounded_rows(profiles.select("lang", "unseen_log_prob").distinct(), 1000)
    unseen = {r["lang"]: r["unseen_log_prob"] for r in langs_rows}
    langs = sorted(unseen)
    # One row per gram with a column for each language, so that the join adds no rows.
    delta = F.col("log_prob") - F.col("unseen_log_prob")
    deltas = profiles.groupBy("gram").agg(
        F.lit(True).alias("known"), *(F.sum(F.when(F.col("lang") == lang, delta)).alias(f"d_{i}") for i, lang in enumerate(langs))
    )
    if fits_broadcast(deltas):
        deltas = F.broadcast(deltas)
    # The gram array is built once per row; its size and its explosion both
    # read the materialized column.
    with_grams = rows.select(*key_cols, text_grams(text_col).alias("_grams"))
    exploded = with_grams.select(
        *key_cols,
        F.coalesce(F.size("_grams"), F.lit(0)).alias("n"),
        F.explode_outer("_grams").alias("gram"),
    )
    scored = exploded.join(deltas, "gram", "left")
    sums = [F.sum(f"d_{i}").alias(f"d_{i}") for i in range(len(langs))]
    agg = scored.groupBy(*key_cols).agg(
        F.first("n").alias("n"), F.count("known").alias("matched"), *sums
    )
    candidates = [
        F.struct(
            (-(F.col("n") * F.lit(unseen[lang]) + F.coalesce(F.col(f"d_{i}"), F.lit(0)))).alias("neg"),
            F.lit(lang).alias("lang"),
        )
        for i, lang in enumerate(langs)
    ]
    best = F.least(*candidates).getField("lang") if len(candidates) > 1 else candidates[0].getField("lang")
    label = F.when(F.col("matched") > 0, best).otherwise(F.lit(UNKNOWN))
    return agg.select(*key_cols, label.alias(label_col))


def with_language(
    rows: DataFrame, profiles: DataFrame, key_cols: Sequence[str], text_col: str, label_col: str = "_lang"
) -> DataFrame:
    """``rows`` with a language label column attached by their key."""
    labels = detect_language(rows.select(*key_cols, text_col), profiles, key_cols, text_col, label_col)
    return rows.join(labels, list(key_cols), "left")
