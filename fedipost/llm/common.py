"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.session import fresh_dir, shared_dir, table

# ASCII white space, the only characters that separate words in these operators.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents table under ``base``."""
    return table(spark, base, "documents")


def text_of(column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def map_rows(
    df: DataFrame, rows: Callable[[Iterator[dict[str, list]]], Iterable[dict[str, Any]]], schema: str
) -> DataFrame:
    """Run ``rows`` over each partition, as column lists in and column lists out.

    ``rows`` gets one dict of Python lists per Arrow batch and yields dicts of
    lists (or numpy arrays) that match ``schema``.
    """
    spark = df.sparkSession
    target = spark.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        columns = ({n: b.column(i).to_pylist() for i, n in enumerate(b.schema.names)} for b in batches)
        for out in rows(columns):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, target)


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Summarize a ``spans`` array (kind, start, end, base) as counts, digest and one string.

    ``n_<kind>`` counts the spans of the plain patterns; ``base_sha256`` is the digest
    of their ``kind:start:end`` list; ``spans`` lists those and the added ones.  The
    array must be ordered by start and kind already.
    """

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(base, _of_kind(k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["base"])).cast("long").alias("n_added"),
    )


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id isn't in ``dropped``; rows without doc_id stay.

    The ids are written first, so that Spark knows their size and can avoid shuffling texts.
    """
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)
