"""Audit how the word use of each source differs from its language and from the other sources."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fedipost.llm.common import documents, map_rows, stored

# Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 30
# Terms listed for each source.
TOP = 50
# Added to every count before shares are taken.
PRIOR = 5
# Different (language, source, term) entries a task holds while counting.
HELD = 200_000
# New terms of a source that a task gathers before it looks for its skyband again.
FRESH = 5_000
# Term counts compared in one task, and sources whose pairs one task sums.
BUCKET_ROWS = 200_000
SOURCE_BLOCK = 100
# Small letters for A-Z, a space for other ASCII, the same byte for the rest.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
GROUP = ["lang", "source"]


def terms(text: bytes) -> list[bytes]:
    """Runs of letters and non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return text.translate(_LETTERS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each term by language and source: lang, source, term, count, docs."""

    def rows(batches):
        held: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def flush():
            for (lang, source), (occurrences, docs) in held.items():
                n = len(occurrences)
                yield {"lang": [lang] * n, "source": [source] * n, "term": [t.decode() for t in occurrences],
                       "count": list(occurrences.values()), "docs": [docs[t] for t in occurrences]}
            held.clear()

        for b in batches:
            for lang, source, text in zip(b["lang"], b["source"], b["text"], strict=True):
                found = terms(text)
                occurrences, docs = held[lang, source]
                occurrences.update(found)
                docs.update(set(found))
            if sum(len(c) for c, _ in held.values()) > HELD:
                yield from flush()
        yield from flush()

    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = map_rows(texts, rows, "lang string, source string, term string, count long, docs long")
    return counts.groupBy(*GROUP, "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: str, total: str) -> Column:
    """1 + floor(10^9 (count + PRIOR) / (total + PRIOR v)) for v kept terms, in whole numbers."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10,0)) * ({count} + {PRIOR})) div ({total} + {PRIOR} * v)")


def skyband(count: np.ndarray, lang_count: np.ndarray, term: list[str], k: int) -> list[int]:
    """Places of the terms that fewer than ``k`` others dominate.

    A term dominates another if it is as frequent in the group or more, as rare in the
    language or rarer, and earlier in UTF-8.  Whatever has k dominators has k among the
    terms kept, so only those are compared.
    """
    place = np.empty(len(term), np.int64)
    place[sorted(range(len(term)), key=lambda i: term[i].encode())] = np.arange(len(term))
    kept: list[int] = []
    rare, early = np.empty(len(term), np.int64), np.empty(len(term), np.int64)
    for i in np.lexsort([place, lang_count, -count]).tolist():
        n = len(kept)
        if n < k or np.count_nonzero((rare[:n] <= lang_count[i]) & (early[:n] <= place[i])) < k:
            rare[n], early[n] = lang_count[i], place[i]
            kept.append(i)
    return kept


def _skybands(counts: DataFrame, k: int) -> DataFrame:
    """The skyband of each (language, source) within each partition."""

    def reduced(parts: list[pa.Table]) -> pa.Table:
        rows = pa.concat_tables(parts)
        numbers = (rows.column(c).to_numpy() for c in ("count", "lang_count"))
        return rows.take(skyband(*numbers, rows.column("term").to_pylist(), k)).combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list[pa.Table]] = defaultdict(list)
        limit: dict[tuple, int] = defaultdict(lambda: FRESH)
        for b in batches:
            places = defaultdict(list)
            for i, group in enumerate(zip(b.column("lang").to_pylist(), b.column("source").to_pylist(), strict=True)):
                places[group].append(i)
            for group, own in places.items():
                held[group].append(pa.Table.from_batches([b.take(pa.array(own))]))
                if sum(map(len, held[group])) > limit[group]:
                    held[group] = [reduced(held[group])]
                    limit[group] = 2 * len(held[group][0]) + FRESH
        for parts in held.values():
            yield from reduced(parts).to_batches()

    return counts.mapInArrow(run, counts.schema)


def distinctive_terms(counts: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms by which each source's share exceeds the language's most: lang, source, item, value, rank.

    The exact order follows the dominance order, so terms outside the ``top``-skyband can't
    be among them.  Skybands of partitions are merged by source and only then ranked.
    """
    near = _skybands(counts.select(*GROUP, "term", "count", "lang_count", "n", "lang_n", "v"), top)
    merged = _skybands(near.repartition(*GROUP), top)
    value = share("count", "n") - share("lang_count", "lang_n")
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = merged.select(*GROUP, F.col("term").alias("item"), value.alias("value")).where("value > 0")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum over all kept terms of the difference between the shares of two sources: lang, source, item, value, rank.

    Terms are dealt out by hash.  A task holds the shares of its terms in all sources of a
    language, zero counts included, and sums the differences of one block of sources to all.
    """
    buckets = counts.count() // BUCKET_ROWS + 1
    blocks = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = blocks // SOURCE_BLOCK + 1
    split = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    known = counts.select(*GROUP, "term", share("count", "n").alias("p"), F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket"), split)
    unseen = F.when(F.col("v") > 0, share("0", "n")).otherwise(0)
    base = groups.select(*GROUP, F.lit(None).cast("string").alias("term"), unseen.alias("p"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"))

    def distances(key: tuple, group: pa.Table) -> pa.Table:
        lang, block, _ = (k.as_py() for k in key)
        rows = sorted(zip(group["source"].to_pylist(), group["term"].to_pylist(), group["p"].to_pylist(), strict=True), key=lambda r: (r[1] or "", r[1] is not None))
        zero = sorted((s, p) for s, t, p in rows if t is None)
        place = {s: i for i, (s, _) in enumerate(zero)}
        empty = np.array([p for _, p in zero], np.int64)
        own = np.arange(len(zero))[block::blocks]
        total = np.zeros((len(own), len(zero)), np.int64)
        shares = empty.copy()
        columns: list[np.ndarray] = []
        before = None

        def add() -> None:
            matrix = np.array(columns).T
            for i, s in enumerate(own):
                total[i] += np.abs(matrix - matrix[s]).sum(axis=1)
            columns.clear()

        for source, term, p in rows:
            if term is None:
                continue
            if term != before and before is not None:
                columns.append(shares)
                shares = empty.copy()
                if len(columns) * len(zero) > 1 << 20:
                    add()
            before = term
            shares[place[source]] = p
        if before is not None:
            columns.append(shares)
            add()
        names = np.array([s for s, _ in zero], object)
        left, right = np.repeat(own, len(zero)), np.tile(np.arange(len(zero)), len(own))
        other = left != right
        return pa.table({
            "lang": pa.array([lang] * int(other.sum()), pa.string()),
            "source": pa.array(names[left[other]], pa.string()),
            "item": pa.array(names[right[other]], pa.string()),
            "value": total.ravel()[other],
        })

    rows = known.unionByName(base.select("*", split))
    sums = rows.groupBy("lang", "block", "bucket").applyInArrow(distances, "lang string, source string, item string, value long")
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return sums.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """How the sources of each language differ: lang, source, part, item, value, rank.

    Each language keeps the terms found in at least ``least`` of its documents.  A term's
    share in a source is taken in billionths, with ``PRIOR`` added to every count, so all
    values are whole numbers.  Rows of part ``pair`` give the summed difference of shares to
    each other source of the language; those of part ``term`` the ``top`` terms whose share in
    the source exceeds that in the language, by the difference.  Ties go by UTF-8.

    Null languages, sources and texts count as empty strings.  Repeated rows count each time.
    A language without kept terms has pairs of value 0 and no terms; an empty table gives no
    rows.  Other columns are ignored.
    """
    counts = stored(count_terms(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")).where(F.col("docs") >= least).drop("docs")
    counts = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
    langs = counts.groupBy("lang").agg(F.sum("count").alias("lang_n"), F.count_distinct("term").alias("v"))
    groups = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in GROUP)).distinct()
    groups = groups.join(counts.groupBy(*GROUP).agg(F.sum("count").alias("n")), GROUP, "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0), "sources")
    full = counts.join(groups, GROUP)
    parts = [("pair", source_distances(full, groups)), ("term", distinctive_terms(full, top))]
    first, second = (rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts)
    return first.unionByName(second)


def audit_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How the sources of the documents table differ in their words, from each other and from their language."""
    return audit_sources(documents(spark, base))
