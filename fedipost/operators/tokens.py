"""Tokens, part-of-speech tags, word classes and lemmas as Spark jobs.

Tokens are exploded to one row per (post, position).  Everything that
depends only on the word (its tag, class and lemma) is computed once per
distinct word: the vocabulary is a partial aggregation of the tokens, which
collapses frequent words on every mapper, and the resource tables are joined
to that vocabulary, not to every token.  The token rows then meet the
vocabulary in one join (broadcast when its measured size allows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedipost.functions.text import WD, WS

# Tokens, tried in this order at each position: the word part before a
# clitic n't; the clitic n't; a clitic 's 're 've 'll 'd 'm after a word
# character; a run of word characters; any other non-whitespace code point.
# Clitics end a word, take either apostrophe and match in any case.
TOKEN = (
    rf"(?i)[{WD}]+?(?=n['’]t(?![{WD}]))"
    rf"|(?i:n['’]t)(?![{WD}])"
    rf"|(?<=[{WD}])(?i:['’](?:s|re|ve|ll|d|m))(?![{WD}])"
    rf"|[{WD}]+"
    rf"|[^{WS}]"
)
# Number tokens: digits, optionally with inner '.' or ',' groups.
NUMBER_TOKEN = r"^\p{Nd}+([.,]\p{Nd}+)*\z"

# Suffix rewrites that propose lemma candidates, per word class:
# (suffix, replacement), tried all together; the shortest known lemma wins.
LEMMA_REWRITES = {
    "n": [("s", ""), ("ses", "s"), ("xes", "x"), ("ches", "ch"), ("shes", "sh"), ("ies", "y"), ("men", "man")],
    "v": [("s", ""), ("es", ""), ("ed", ""), ("ing", ""), ("ies", "y"), ("es", "e"), ("ed", "e"), ("ing", "e")],
    "a": [("er", ""), ("est", ""), ("er", "e"), ("est", "e")],
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(c: Column | str) -> Column:
    """Word, clitic and punctuation tokens of a text, in order."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN), 0)


def tokenize(rows: DataFrame, key_cols: Sequence[str], text_col: str, keep_empty: bool = False) -> DataFrame:
    """One row per token: ``key_cols``, ``pos`` (from 1) and ``token``.

    With ``keep_empty`` every input row keeps at least one row (token null),
    so later per-post aggregation needs no join back to the input.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    out = rows.select(*key_cols, explode(token_array(text_col)).alias("pos", "token"))
    return out.withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_class(tag: Column | str) -> Column:
    """Word class for lemma lookup from a Treebank tag's first character."""
    t = F.substring(_col(tag), 1, 1)
    return (
        F.when(t == "J", F.lit("a"))
        .when(t == "V", F.lit("v"))
        .when(t == "R", F.lit("r"))
        .otherwise(F.lit("n"))
    )


def best_tags(lexicon: DataFrame) -> DataFrame:
    """Most frequent tag per lexicon word, ties to the alphabetically first tag."""
    return lexicon.groupBy("word").agg(F.min(F.struct(-F.col("frequency"), F.col("tag"))).alias("b")).select(
        "word", F.col("b.tag").alias("lexicon_tag")
    )


def fallback_tag(token: Column | str) -> Column:
    """Tag of a word missing from the lexicon, by shape and suffix."""
    tok = _col(token)
    w = F.lower(tok)
    return (
        F.when(tok.rlike(NUMBER_TOKEN), F.lit("CD"))
        .when(~tok.rlike(r"[\p{L}\p{Nd}]"), F.lit("SYM"))
        .when(w.endswith("ing"), F.lit("VBG"))
        .when(w.endswith("ed"), F.lit("VBD"))
        .when(w.endswith("ly"), F.lit("RB"))
        .when(w.endswith("est"), F.lit("JJS"))
        .otherwise(F.lit("NN"))
    )


def tag_vocabulary(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct tokens with their tag and word class."""
    vocab = tokens.where(F.col("token").isNotNull()).select("token").distinct()
    tagged = vocab.join(best_tags(lexicon), F.lower(vocab["token"]) == F.col("word"), "left")
    tag = F.coalesce(F.col("lexicon_tag"), fallback_tag("token"))
    return tagged.select("token", tag.alias("tag")).withColumn("word_class", word_class("tag"))


def lemma_vocabulary(vocab: DataFrame, exceptions: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Lemma of each (token, word_class): exception, known form, shortest known rewrite, else itself.

    All lookups are one equi-join of candidates against one table of known
    forms, then one aggregation that keeps the best candidate by priority
    (exception, the token itself, a rewrite by length then alphabet, the
    token unchanged).
    """
    known = exceptions.select(
        F.col("form").alias("cand"), "word_class", F.lit("exception").alias("src"), F.col("lemma").alias("out")
    ).unionByName(
        lemmas.select(F.col("lemma").alias("cand"), "word_class", F.lit("lemma").alias("src"),
                      F.col("lemma").alias("out"))
    ).distinct()
    rewrites = [
        F.when(
            (F.col("word_class") == cls) & F.col("token").endswith(suffix),
            F.struct(
                F.concat(F.expr(f"substring(token, 1, length(token) - {len(suffix)})"), F.lit(repl)).alias("cand"),
                F.lit(True).alias("rewritten"),
            ),
        )
        for cls, rules in LEMMA_REWRITES.items()
        for suffix, repl in rules
    ]
    candidates = vocab.select(
        "token", "word_class", "tag",
        F.explode(F.filter(
            F.array(F.struct(F.col("token").alias("cand"), F.lit(False).alias("rewritten")), *rewrites),
            lambda x: x.isNotNull(),
        )).alias("c"),
    ).select("token", "word_class", "tag", "c.cand", "c.rewritten")
    matched = candidates.join(known, ["cand", "word_class"]).select(
        "token", "word_class", "tag",
        F.when(~F.col("rewritten") & (F.col("src") == "exception"), F.lit(0))
        .when(~F.col("rewritten") & (F.col("src") == "lemma"), F.lit(1))
        .when(F.col("rewritten") & (F.col("src") == "lemma"), F.lit(2))
        .alias("priority"),
        F.char_length("out").alias("len"),
        "out",
    ).where(F.col("priority").isNotNull())
    fallback = vocab.select(
        "token", "word_class", "tag", F.lit(3).alias("priority"), F.lit(0).alias("len"), F.col("token").alias("out")
    )
    # The tag depends only on the token, so grouping by it adds no groups.
    best = matched.unionByName(fallback).groupBy("token", "word_class", "tag").agg(
        F.min(F.struct(
            "priority",
            F.when(F.col("priority") == 2, F.col("len")).otherwise(F.lit(0)).alias("len"),
            "out",
        )).alias("b")
    )
    return best.select("token", "tag", "word_class", F.col("b.out").alias("lemma"))


def reassemble(rows: DataFrame, key_cols: Sequence[str], value_col: str, null_col: str) -> DataFrame:
    """Join per-token values back into one space-separated string per post, in position order.

    ``null_col`` marks posts whose text was null; they give null, posts with
    no tokens give the empty string.
    """
    agg = rows.groupBy(*key_cols).agg(
        F.first(null_col).alias("_null"),
        F.array_sort(
            F.collect_list(F.when(F.col(value_col).isNotNull(), F.struct("pos", F.col(value_col).alias("v"))))
        ).alias("_parts"),
    )
    return agg.select(
        *key_cols,
        F.when(~F.col("_null"), F.array_join(F.transform("_parts", lambda p: p["v"]), " ")).alias("result"),
    )
