"""Spelling correction and word-boundary repair against a term-frequency dictionary.

Candidates come from a symmetric-deletion join: every word and every term is
keyed by the strings made by deleting up to two characters from its first
seven, and words meet terms on equal keys (an equi-join, never a cross
join).  The join can only over-approximate, so each candidate pair is then
scored with the exact restricted Damerau-Levenshtein (optimal string
alignment) distance, written as a Spark higher-order expression.  All of this
runs on distinct words; posts meet the resulting corrections in one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fedipost.session import stored


# Words: runs of letters and numbers, optionally joined by inner apostrophes.
WORD = r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*"
PREFIX_LENGTH = 7
MAX_DISTANCE = 2


def word_array(c: Column | str) -> Column:
    """The words of a text, in order; punctuation, '_' and emoji are dropped."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(c, F.lit(WORD), 0)


def deletion_keys(c: Column | str, prefix: int = PREFIX_LENGTH, max_distance: int = MAX_DISTANCE) -> Column:
    """The prefix of a word and every string made by deleting up to ``max_distance`` (1 or 2) of its characters."""
    c = F.col(c) if isinstance(c, str) else c
    p = F.substring(c, 1, prefix)

    def deletes(s: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.char_length(s)),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 20))),
        )

    one = F.when(F.char_length(p) > 0, deletes(p)).otherwise(F.array().cast("array<string>"))
    if max_distance < 2:
        return F.array_distinct(F.concat(F.array(p), one))
    two = F.flatten(F.transform(one, lambda s: F.when(F.char_length(s) > 0, deletes(s)).otherwise(
        F.array().cast("array<string>"))))
    return F.array_distinct(F.concat(F.array(p), one, two))


# Optimal string alignment distance between columns a and b: rows of the
# dynamic programme are built left to right; the swap term looks two rows back.
OSA_DISTANCE_SQL = """
CASE WHEN char_length({a}) = 0 THEN char_length({b})
     WHEN char_length({b}) = 0 THEN char_length({a})
     ELSE aggregate(
       sequence(1, char_length({a})),
       named_struct('p2', cast(array() AS array<int>), 'p1', sequence(0, char_length({b}))),
       (acc, i) -> named_struct(
         'p2', acc.p1,
         'p1', aggregate(
           sequence(1, char_length({b})),
           array(i),
           (row, j) -> concat(row, array(least(
             acc.p1[j] + 1,
             row[j - 1] + 1,
             acc.p1[j - 1] + IF(substring({a}, i, 1) = substring({b}, j, 1), 0, 1),
             IF(i > 1 AND j > 1 AND substring({a}, i, 1) = substring({b}, j - 1, 1)
                AND substring({a}, i - 1, 1) = substring({b}, j, 1), acc.p2[j - 2] + 1, 1000000)))))),
       acc -> acc.p1[char_length({b})])
END
"""


def osa_distance(a: str, b: str) -> Column:
    """Restricted Damerau-Levenshtein distance between two string columns."""
    return F.expr(OSA_DISTANCE_SQL.format(a=a, b=b))


def best_corrections(words: DataFrame, terms: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each distinct ``word``: the best term within ``max_distance`` and its distance.

    Best = smallest distance, then largest frequency, then the alphabetically
    first term.  Words without any candidate are absent from the result.
    """
    w = words.select("word").distinct().select(
        "word", F.explode(deletion_keys("word", PREFIX_LENGTH, max_distance)).alias("key")
    )
    t = terms.select("term", "frequency").select(
        "term", "frequency", F.explode(deletion_keys("term", PREFIX_LENGTH, max_distance)).alias("key")
    )
    pairs = w.join(t, "key").select("word", "term", "frequency").distinct()
    # Cheap bounds first: an edit changes the length by at most one, and the
    # plain edit distance is at most twice the swap-aware one.
    near = pairs.where(
        (F.abs(F.char_length("word") - F.char_length("term")) <= max_distance)
        & (F.levenshtein("word", "term", 2 * max_distance) >= 0)
    )
    scored = near.withColumn("distance", osa_distance("word", "term")).where(F.col("distance") <= max_distance)
    best = scored.groupBy("word").agg(
        F.min(F.struct("distance", (-F.col("frequency")).alias("nf"), "term")).alias("b")
    )
    return best.select("word", F.col("b.term").alias("correction"), F.col("b.distance").cast("int").alias("distance"))


def word_tokens(rows: DataFrame, key_cols: Sequence[str], text_col: str) -> DataFrame:
    """One row per word (``pos`` from 1) and at least one row per input row; ``_null`` marks null text."""
    prepared = rows.select(*key_cols, F.col(text_col).isNull().alias("_null"), word_array(text_col).alias("_words"))
    return prepared.select(
        *key_cols, "_null", F.posexplode_outer("_words").alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def spelling_map(tokens: DataFrame, terms: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Correction of every distinct word that is not a term and holds no digit."""
    vocab = tokens.where(F.col("word").isNotNull() & ~F.col("word").rlike(r"\p{N}")).select("word").distinct()
    unknown = vocab.join(terms.select(F.col("term").alias("word")), "word", "left_anti")
    return best_corrections(unknown, terms, max_distance)


def apply_spelling(tokens: DataFrame, terms: DataFrame) -> DataFrame:
    """Tokens with ``word`` replaced by its correction when it has one."""
    fixes = spelling_map(tokens, terms)
    joined = tokens.join(fixes, "word", "left")
    return joined.withColumn("word", F.coalesce(F.col("correction"), F.col("word"))).drop("correction", "distance")


def merge_split_words(tokens: DataFrame, key_cols: Sequence[str], terms: DataFrame) -> DataFrame:
    """Join wrongly split neighbours and split run-together words, by the term dictionary.

    Merges go left to right: a pair with at least one unknown word whose
    concatenation is a term becomes that term, and the scan resumes after it.
    Then each unknown word with no term within distance 1 is cut into the two
    terms with the largest frequency product (ties: shorter first part).
    """
    term_set = terms.select(F.col("term").alias("_t"), F.lit(True).alias("_is"))
    by_post = Window.partitionBy(*key_cols).orderBy("pos")
    known = tokens.join(term_set, tokens["word"] == term_set["_t"], "left").select(
        *tokens.columns, F.coalesce(F.col("_is"), F.lit(False)).alias("known")
    )
    step = known.select(
        "*",
        F.lead("word").over(by_post).alias("next_word"),
        F.lead("known").over(by_post).alias("next_known"),
    ).withColumn("pair", F.concat("word", "next_word"))
    pair_terms = terms.select(F.col("term").alias("pair"), F.lit(True).alias("pair_is_term"))
    cand = step.join(pair_terms, "pair", "left").withColumn(
        "c",
        F.coalesce(F.col("pair_is_term"), F.lit(False))
        & F.col("next_word").isNotNull()
        & ~(F.col("known") & F.col("next_known")),
    )
    # Greedy leftmost choice: within a run of consecutive candidate pairs the
    # 1st, 3rd, 5th ... are taken.
    last_off = F.max(F.when(~F.col("c"), F.col("pos"))).over(by_post.rowsBetween(Window.unboundedPreceding, 0))
    picked = cand.withColumn("picked", F.col("c") & ((F.col("pos") - F.coalesce(last_off, F.lit(0)) - 1) % 2 == 0))
    merged = picked.withColumn("prev_picked", F.coalesce(F.lag("picked").over(by_post), F.lit(False))).where(
        ~F.col("prev_picked")
    ).select(
        *key_cols,
        "_null",
        "pos",
        F.when(F.col("picked"), F.col("pair")).otherwise(F.col("word")).alias("word"),
        (F.col("picked") | F.col("known")).alias("known"),
    )
    # Both the vocabulary and the result below read the merged words.
    merged = stored(merged, "merged-words")
    # Splits, computed once per distinct unknown word.
    unknown = merged.where(F.col("word").isNotNull() & ~F.col("known")).select("word").distinct()
    near = best_corrections(unknown, terms, 1).select("word")
    splittable = unknown.join(near, "word", "left_anti")
    cuts = splittable.select(
        "word", F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("k")
    ).where(F.char_length("word") >= 2)
    cuts = cuts.select(
        "word", "k", F.substring("word", F.lit(1), F.col("k")).alias("left"),
        F.expr("substring(word, k + 1)").alias("right"),
    )
    freq = terms.select("term", "frequency")
    lf = freq.select(F.col("term").alias("left"), F.col("frequency").alias("lf"))
    rf = freq.select(F.col("term").alias("right"), F.col("frequency").alias("rf"))
    scored = cuts.join(lf, "left").join(rf, "right")
    best = scored.groupBy("word").agg(
        F.min(F.struct((-(F.col("lf").cast("decimal(19,0)") * F.col("rf").cast("decimal(19,0)"))).alias("p"), "k", "left", "right")).alias("b")
    ).select("word", F.concat_ws(" ", "b.left", "b.right").alias("split"))
    out = merged.join(best, "word", "left")
    return out.select(*key_cols, "_null", "pos", F.coalesce(F.col("split"), F.col("word")).alias("word"))
