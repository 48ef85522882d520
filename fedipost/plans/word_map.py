"""One table from each distinct word to what the cleaning steps make of it.

Spelling, stop words and lemmas depend on a word alone, never on its neighbours.  So they
run once over the vocabulary, and the posts meet the result in a single join.  The map is
stored: its size is then known to the join, and it can be reviewed or used for later posts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedipost.operators import spelling as P
from fedipost.operators.tokens import reassemble
from fedipost.plans.words import lemmatize
from fedipost.session import stored


def repaired_words(rows: DataFrame, key_cols: list[str], text_col: str, terms: DataFrame) -> DataFrame:
    """The words of each text once split words are joined and run-together words split, a row each."""
    repaired = P.merge_split_words(P.word_tokens(rows, key_cols, text_col), key_cols, terms)
    parts = repaired.select(*key_cols, "_null", "pos", F.posexplode_outer(F.split("word", " ")).alias("sub", "word"))
    return parts.select(*key_cols, "_null", (F.col("pos") * 2 + F.coalesce(F.col("sub"), F.lit(0))).alias("pos"), "word")


def map_words(words: DataFrame, terms: DataFrame, stop_words: DataFrame | None = None, lemma_tables: tuple[DataFrame, ...] | None = None) -> DataFrame:
    """word, corrected and final_word of each distinct ``word``; a stop word ends as the empty string.

    ``lemma_tables`` are the tag lexicon, lemma exceptions and lemmas.  Steps whose tables are
    left out are skipped.
    """
    vocabulary = words.where(F.col("word").isNotNull()).select("word").distinct()
    fixes = P.spelling_map(vocabulary, terms)
    corrected = stored(vocabulary.join(fixes, "word", "left").select("word", F.coalesce("correction", "word").alias("corrected")), "corrected-words")
    finals = corrected.select("corrected").distinct().withColumn("final_word", F.col("corrected"))
    if lemma_tables:
        finals = lemmatize(finals.select("corrected"), ["corrected"], "corrected", *lemma_tables).withColumnRenamed("result", "final_word")
    if stop_words is not None:
        listed = stop_words.select(F.lower("word").alias("_stop")).distinct()
        stopped = finals.join(listed, F.lower("corrected") == F.col("_stop"), "left")
        finals = stopped.select("corrected", F.when(F.col("_stop").isNull(), F.col("final_word")).otherwise("").alias("final_word"))
    return stored(corrected.join(finals, "corrected").select("word", "corrected", "final_word"), "word-map")


def apply_map(words: DataFrame, key_cols: list[str], word_map: DataFrame) -> DataFrame:
    """``key_cols`` and ``result``: each text with its words replaced by their final ones, empty ones left out."""
    finals = words.join(word_map.select("word", "final_word"), "word", "left")
    return reassemble(finals.withColumn("final_word", F.nullif("final_word", F.lit(""))), key_cols, "final_word", "_null")


def split_joined(words: DataFrame, terms: DataFrame) -> DataFrame:
    """word and parts: run-together words cut into terms, however many it takes.

    ``words`` holds distinct words.  Listed are those that are no term, have none within one
    edit and can be cut completely.  The fewest parts win, then the largest product of
    frequencies, then the shortest first parts.  Every piece of a word that is no longer
    than the longest term is looked up in one join; the best way through the pieces found
    is then worked out word by word.
    """
    unknown = words.join(terms.select(F.col("term").alias("word")), "word", "left_anti")
    unknown = stored(unknown.join(P.best_corrections(unknown, terms, 1), "word", "left_anti").select("word"), "unknown-words")
    longest = terms.agg(F.max(F.char_length("term"))).first()[0] or 0
    starts = unknown.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word") - 1)).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(longest), F.char_length("word") - F.col("start")))
    pieces = starts.where(F.lit(longest) > 0).select("word", "start", F.explode(sizes).alias("size"))
    pieces = pieces.withColumn("term", F.substring("word", F.col("start") + 1, F.col("size")))
    steps = pieces.join(terms, "term").groupBy("word").agg(F.collect_list(F.struct("start", "size", "frequency")).alias("steps"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = [best_cut(w, [(s["start"], s["size"], s["frequency"]) for s in steps]) for w, steps in zip(b["word"], b["steps"], strict=True)]
            yield pd.DataFrame({"word": b["word"], "parts": parts})

    return steps.mapInPandas(cut, "word string, parts array<string>").where("parts IS NOT NULL")


def best_cut(word: str, steps: list[tuple[int, int, int]]) -> list[str] | None:
    """The best way to cut ``word`` completely by (start, size, frequency) of the terms in it; null if there is none."""
    best: dict[int, tuple[int, int, tuple[int, ...]]] = {len(word): (0, -1, ())}
    for start, size, frequency in sorted(steps, reverse=True):
        if (rest := best.get(start + size)) is not None:
            way = (rest[0] + 1, rest[1] * frequency, (size, *rest[2]))
            best[start] = min(best.get(start, way), way)
    if 0 not in best:
        return None
    parts, at = [], 0
    for size in best[0][2]:
        parts.append(word[at : at + size])
        at += size
    return parts
