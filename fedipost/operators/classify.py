"""A text classifier learnt from labelled examples: naive Bayes over the words a text holds.

Fitting counts, for each word, the texts of every label that hold it.  The log probabilities
are stored as rounded integers, one row per word, so scores do not depend on the order in
which partitions add them up, and equal texts always get equal labels.  A classifier that
does no better than its most frequent label on texts kept aside gives that label to all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.functions import text as T
from fedipost.session import bounded_rows, fresh_dir

# Labels a classifier can tell apart.
MAX_LABELS = 1_000
# One text in so many is kept aside to test a fit.
HELD_OUT = 4


def text_words(c: Column | str) -> Column:
    """The different words of a text, without links, mentions, hashtags, digits, punctuation and case."""
    return F.array_distinct(F.filter(F.split(T.clean_patterns(c), " "), lambda w: w != ""))


@dataclass(frozen=True)
class Classifier:
    """Labels from most to least frequent, and a table of each word's weight for every label.

    The row with a null word holds the weights that every text starts from.
    """

    labels: list[str]
    weights: DataFrame
    path: str


def load(spark: SparkSession, path: str) -> Classifier:
    """A classifier stored by ``fit``."""
    labels = [r["label"] for r in spark.read.parquet(f"{path}/labels").orderBy("place").collect()]
    return Classifier(labels, spark.read.parquet(f"{path}/weights"), path)


def _store(examples: DataFrame, path: str) -> Classifier:
    """Fit on all ``examples`` (words, label) and store the result under ``path``."""
    spark = examples.sparkSession
    sizes = bounded_rows(examples.groupBy("label").count().orderBy(F.desc("count"), "label"), MAX_LABELS)
    spark.createDataFrame([(i, r["label"], r["count"]) for i, r in enumerate(sizes)], "place int, label string, texts long").write.parquet(f"{path}/labels")
    counts = examples.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.array(*(F.count(F.when(F.col("label") == r["label"], 1)) for r in sizes), F.lit(0).cast("long")).alias("n")
    )
    total = sum(r["count"] for r in sizes)

    def log(share: Column) -> Column:
        return F.round(1000 * F.log(share)).cast("long")

    weights = F.array(*(log((F.col("n")[i] + 1) / F.lit(float(r["count"] + 2))) for i, r in enumerate(sizes)))
    start = F.array(*(log(F.lit(r["count"] / total)) for r in sizes)) if sizes else F.array().cast("array<long>")
    table = counts.select("word", weights.cast("array<long>").alias("weights"))
    table.union(spark.range(1).select(F.lit(None).cast("string"), start)).write.parquet(f"{path}/weights")
    return load(spark, path)


def classify(rows: DataFrame, key_cols: Sequence[str], text_col: str, model: Classifier, label_col: str = "label") -> DataFrame:
    """``key_cols`` and the best label for every row; null if the classifier knows no label.

    Words that no example held say nothing.  Ties go to the more frequent label.
    """
    words = rows.select(*key_cols, F.coalesce(text_words(text_col), F.array().cast("array<string>")).alias("_words"))
    if not model.labels:
        return words.select(*key_cols, F.lit(None).cast("string").alias(label_col))
    start = model.weights.where("word IS NULL").first()["weights"]
    tokens = words.select(*key_cols, F.explode_outer("_words").alias("word"))
    sums = [F.sum(F.col("weights")[i]).alias(f"_{i}") for i in range(len(model.labels))]
    scores = tokens.join(model.weights.where("word IS NOT NULL"), "word", "left").groupBy(*key_cols).agg(*sums)
    ranked = F.array(*(F.struct((F.lit(-s) - F.coalesce(F.col(f"_{i}"), F.lit(0))).alias("cost"), F.lit(i).alias("place")) for i, s in enumerate(start)))
    names = F.array(*map(F.lit, model.labels))
    return scores.select(*key_cols, F.get(names, F.array_min(ranked)["place"]).alias(label_col))


def accuracy(examples: DataFrame, model: Classifier) -> DataFrame:
    """One row: texts, correct, accuracy and the share of the most frequent label, over labelled ``examples`` (key, text, label)."""
    found = classify(examples, ["key", "label"], "text", model, "found")
    per_label = found.groupBy("label").agg(F.count("*").alias("n"), F.count(F.when(F.col("found") == F.col("label"), 1)).alias("right"))
    texts = F.sum("n")
    return per_label.agg(
        texts.alias("texts"), F.sum("right").alias("correct"), (F.sum("right") / texts).alias("accuracy"), (F.max("n") / texts).alias("majority_share")
    )


def fit(examples: DataFrame, path: str | None = None) -> tuple[Classifier, DataFrame]:
    """Fit a classifier on distinct ``examples`` (key, text, label) and store it; with it comes its report.

    A first fit leaves every fourth text out, by a hash of its key, and is tested on those.
    The report has its accuracy beside the share of the most frequent label.  The
    classifier returned is fitted on all examples; if words did not help in the test, it is
    stored without them and gives every text the most frequent label.
    """
    spark = examples.sparkSession
    path = path or fresh_dir(spark, "classifier")
    aside = F.pmod(F.xxhash64("key"), F.lit(HELD_OUT)) == 0
    trial = _store(examples.where(~aside).select(text_words("text").alias("words"), "label"), f"{path}/trial")
    accuracy(examples.where(aside), trial).write.parquet(f"{path}/report")
    report = spark.read.parquet(f"{path}/report")
    result = report.first()
    words = text_words("text") if result["texts"] and result["accuracy"] > result["majority_share"] else F.array().cast("array<string>")
    return _store(examples.select(words.alias("words"), "label"), path), report
