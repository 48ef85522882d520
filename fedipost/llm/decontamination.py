"""Find benchmark items inside documents, with DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.llm.common import documents, stored, text_of
from fedipost.session import table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Windows as similar as that differ in about 10 of 64 bits, with a deviation of 3.
MAX_BITS = 20
LANES = 32


def words_of(text: Column) -> Column:
    """Lower-case words of ``text``, separated by white space."""
    return F.split(F.lower(F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))), r"[\x20\t-\r]+")


def shingles(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words; there must be that many."""
    starts = F.sequence(F.lit(0), F.size(words) - size)
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))


def fingerprints(windows: DataFrame, key: str) -> DataFrame:
    """64-bit SimHash of the ``grams`` array of each ``key``: fingerprint (long).

    A bit is set if it is in over half the shingles.  Each of 32 sums counts two bits, one
    in either half of a long.
    """
    mask = F.lit((1 << LANES) + 1)
    one = windows.select(key, F.explode("grams").alias("g"))
    sums = one.groupBy(key).agg(
        F.count("*").alias("n"),
        *(F.sum(F.shiftrightunsigned("g", j).bitwiseAND(mask)).alias(f"s{j}") for j in range(LANES)),
    )
    bits = []
    for j in range(LANES):
        low = F.col(f"s{j}").bitwiseAND(F.lit((1 << LANES) - 1))
        high = F.shiftrightunsigned(f"s{j}", LANES)
        top = 1 << j + LANES
        bits.append(F.when(low * 2 > F.col("n"), F.lit(1 << j).cast("long")).otherwise(F.lit(0).cast("long")))
        bits.append(F.when(high * 2 > F.col("n"), F.lit(top - (1 << 64) if top >> 63 else top)).otherwise(F.lit(0).cast("long")))
    return sums.select(key, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def blocks(bits: int) -> Column:
    """The fingerprint cut into one block more than ``bits``, as (place, value) structs.

    Fingerprints at most ``bits`` apart agree in one block at least.
    """
    edges = [round(i * 64 / (bits + 1)) for i in range(bits + 2)]
    return F.array(
        *(
            F.struct(F.lit(a).alias("place"), F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("value"))
            for a, b in zip(edges, edges[1:], strict=False)
        )
    )


def _items(benchmark: DataFrame, size: int) -> DataFrame:
    """Items cut into shingles of ``size`` words: those that have so many, or exactly as many if fewer than five."""
    own = benchmark.select("item_id", words_of(text_of()).alias("words"))
    fits = F.size("words") >= size if size == SHINGLE_WORDS else F.size("words") == size
    own = own.where(fits & (F.element_at("words", 1) != ""))
    return own.select("item_id", F.size("words").alias("length"), shingles(F.col("words"), size).alias("grams"))


def _starts(hits: Column, size: Column, least: Column, last: Column) -> Column:
    """Starts, up to ``last``, of all windows of ``size`` places that hold at least ``least`` of the sorted ``hits``."""

    def first_at(i: Column) -> Column:
        """Starts of the windows whose first hit is number ``i``."""
        after = F.when(i > 0, F.get(hits, i - 1) + 1).otherwise(F.lit(0))
        low = F.greatest(after, F.get(hits, i + least - 1) - size + 1)
        high = F.least(F.get(hits, i), last)
        return F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(hits) - least), first_at))


def _windows(docs: DataFrame, items: DataFrame, size: int, similarity: float) -> DataFrame:
    """Item-sized windows of the documents: doc_id, start, length, grams.

    A window can only be similar enough to an item if it holds most of its shingles, in
    any order.  So all windows are taken that hold as many shingles of items of their length.
    """
    anchors = stored(items.select("length", F.explode("grams").alias("gram")).distinct(), "anchors")
    whole = docs.select("doc_id", words_of(text_of()).alias("words")).where(F.size("words") >= size)
    found = whole.select("doc_id", F.size("words").alias("n"), F.posexplode(shingles(F.col("words"), size)).alias("at", "gram"))
    hits = found.join(anchors, "gram").groupBy("doc_id", "n", "length").agg(F.array_sort(F.collect_set("at")).alias("hits"))
    own = F.least("n", "length") - (size - 1)
    least = F.ceil((own + F.col("length") - (size - 1)) * (similarity / (1 + similarity)) - 1e-6).cast("int")
    hits = hits.withColumns({"own": own, "least": F.greatest(least, F.lit(1))}).where(F.size("hits") >= F.col("least"))
    starts = _starts(F.col("hits"), F.col("own"), F.col("least"), F.col("n") - (size - 1) - F.col("own"))
    places = hits.select("doc_id", "length", F.explode(starts).alias("start")).distinct()
    places = stored(places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("places")), "places")
    held = whole.join(places, "doc_id").select("doc_id", "places", shingles(F.col("words"), size).alias("all"))
    cut = F.transform(
        "places",
        lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), F.slice("all", p["start"] + 1, p["length"] - size + 1).alias("grams")),
    )
    return held.select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.*")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, bits: int = MAX_BITS) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, similarity, start, length.

    Windows of an item's length get a SimHash over their five-word shingles.  Those within
    ``bits`` of an item's are found by equal blocks and kept if the shingles' weighted
    Jaccard similarity (shared over all occurrences) reaches ``similarity``.  The best
    window of each document and item is returned, as word offset and number of words.

    Items of fewer than five words are one shingle.  Null, empty and blank texts on either
    side match nothing; repeated rows of one doc_id or item_id count as one document or
    item; empty tables give no rows.  Other columns are ignored.
    """
    lengths = benchmark.select(F.least(F.size(words_of(text_of())), F.lit(SHINGLE_WORDS)).alias("n")).distinct()
    sizes = sorted(r["n"] for r in lengths.collect())  # five values at most
    parts = []
    for size in sizes or [SHINGLE_WORDS]:
        items = stored(_items(benchmark, size).withColumn("item", F.monotonically_increasing_id()), "items")
        windows = stored(_windows(docs, items, size, similarity).withColumn("window", F.monotonically_increasing_id()), "windows")
        parts.append(_matches(windows, items, similarity, bits))
    best = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("back"), "length")).alias("m")
    )
    return best.select("doc_id", "item_id", "m.similarity", (-F.col("m.back")).alias("start"), "m.length")


def _matches(windows: DataFrame, items: DataFrame, similarity: float, bits: int) -> DataFrame:
    """Pairs of windows and items of equal length that are similar enough."""

    def keyed(rows: DataFrame, key: str) -> DataFrame:
        prints = fingerprints(rows, key).join(rows.select(key, "length"), key)
        return prints.select(key, "length", F.col("fingerprint").alias(f"{key}_print"), F.explode(blocks(bits)).alias("block"))

    near = F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= bits
    pairs = keyed(windows, "window").join(keyed(items, "item"), ["length", "block"]).where(near).select("window", "item").distinct()

    def counted(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key, F.explode("grams").alias("gram")).groupBy(key, "gram").agg(F.count("*").alias(f"{key}_n"))

    shared = (
        pairs.join(counted(windows, "window"), "window")
        .join(counted(items, "item"), ["item", "gram"])
        .groupBy("window", "item")
        .agg(F.sum(F.least("window_n", "item_n")).alias("shared"))
    )
    sized = shared.join(windows.select("window", "doc_id", "start", "length", F.size("grams").alias("n")), "window").join(
        items.select("item", "item_id", F.size("grams").alias("m")), "item"
    )
    value = F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))
    return sized.select("doc_id", "item_id", value.alias("similarity"), "start", "length").where(F.col("similarity") >= similarity)


def find_benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds an item of the benchmark table, with its place and similarity."""
    return contaminated(documents(spark, base), table(spark, base, "benchmark"))
