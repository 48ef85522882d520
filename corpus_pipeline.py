"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables).  All but the last return the documents
that stay, with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.llm.common import documents, stored, without
from fedipost.llm.decontamination import contaminated
from fedipost.llm.exact_dedup import exact_duplicates
from fedipost.llm.packing import pack_documents
from fedipost.llm.quality import classify
from fedipost.llm.simhash import near_duplicates
from fedipost.session import table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the character model of trusted text finds malformed."""
    # The text stays out of the struct, so that each row carries it once.
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("document")
    good = classify(docs.select("doc_id", "lang", "text", rest), table(spark, base, "labels")).where("kept")
    return good.select(*("text" if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each text, the one of smallest doc_id, and one of each repeated row."""
    once = without(docs, exact_duplicates(docs).where("NOT kept"))
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return once
    return without(once, repeated).unionByName(once.join(repeated.select("doc_id"), "doc_id", "left_semi").distinct())


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near-duplicates."""
    return without(docs, near_duplicates(docs).where("doc_id != component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without(docs, contaminated(docs, table(spark, base, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table; each stage's result is written and reread."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
