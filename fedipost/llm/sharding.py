"""Split a table into shards of equal bytes with a k-d tree over document metadata."""

from __future__ import annotations

import os.path
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.llm.common import documents, stored, text_of

SHARDS = 8
# A cut may miss its target weight by this share of a shard.
TOLERANCE = 0.002
# A group of equal texts is placed by itself if it holds over this share of a shard's bytes or rows.
LARGE = 0.01
# Hex digits of a position told apart in one pass: at most 4096 sums per node.
DIGITS = 3


@dataclass
class Cut:
    """A node being split: rows whose key starts below ``prefix`` go left, and those at it if ``takes``."""

    node: int
    rooms: list[float]  # weight that each shard of the node should get
    weight: int
    dimension: int
    prefix: str = ""
    below: int = 0
    done: bool = False
    takes: bool = True
    left: int = field(init=False)

    def __post_init__(self) -> None:
        self.left = len(self.rooms) // 2

    @property
    def target(self) -> float:
        return self.weight * sum(self.rooms[: self.left]) / (sum(self.rooms) or 1)


def position(column: Column, kind: str) -> Column:
    """A value's place along its dimension: numbers by logarithm, strings by first bytes; null first."""
    if kind == "string":
        start = F.conv(F.hex(F.rpad(F.substring(column.cast("binary"), 1, 6), 6, F.lit(b"\0"))), 16, 10)
        return F.coalesce(start.cast("double") + 1, F.lit(0.0))
    return F.coalesce(F.signum(column) * F.log1p(F.abs(column)), F.lit(0.0)).cast("double")


def _keys(rows: DataFrame, dimensions: int) -> Column:
    """Sort key of a group of equal texts in its node's dimension: position, then content."""
    place = F.get(F.array(*(F.col(f"d{i}") for i in range(dimensions))), F.col("dimension"))
    parts = ((place * (2**48 - 1)).cast("long"), F.col("content"))
    return F.concat(*(F.lpad(F.hex(p), 16, "0") for p in parts))


def _narrow(cut: Cut, bins: list) -> None:
    """Move ``cut`` into the bin that holds the target weight; stop when it is light enough."""
    slack = TOLERANCE * cut.weight / len(cut.rooms)
    for b in sorted(bins, key=lambda b: b["digits"]):
        if cut.below + b["weight"] < cut.target - slack:
            cut.below += b["weight"]
            continue
        shared = os.path.commonprefix([b["low"], b["high"]])
        cut.prefix = max(cut.prefix + b["digits"], shared, key=len)
        cut.done = abs(cut.below + b["weight"] - cut.target) <= slack or b["low"] == b["high"]
        cut.takes = not cut.done or abs(cut.below + b["weight"] - cut.target) <= abs(cut.below - cut.target)
        return
    cut.done = True


def kd_shards(meta: DataFrame, rooms: list[float], dimensions: int) -> DataFrame:
    """Add ``shard`` to ``meta`` (content, size, node 0, d0, d1, ... in 0 to 1), one row per content.

    ``rooms`` has the weight that each shard should get.  A node of n shards is cut at the
    weighted median (or the share of its left half) of the dimension in which it is widest,
    until each leaf is one shard.  All nodes of a level are cut together; each pass sums
    weights by a few digits of the position on the executors, so the driver sees at most
    4096 sums a node.
    """
    spark = meta.sparkSession
    rows, counts = meta, {0: len(rooms)}
    while any(n > 1 for n in counts.values()):
        extent = [f"max(d{i}) - min(d{i}) AS w{i}" for i in range(dimensions)]
        sums = rows.groupBy("node").agg(F.sum("size").alias("weight"), *map(F.expr, extent)).collect()
        cuts = {
            r["node"]: Cut(
                r["node"],
                rooms[r["node"] : r["node"] + counts[r["node"]]],
                r["weight"],
                max(range(dimensions), key=lambda i, r=r: r[f"w{i}"]),
            )
            for r in sums
            if counts[r["node"]] > 1
        }
        if not cuts:  # no rows at all
            break
        while open_cuts := [c for c in cuts.values() if not c.done]:
            inside = _with_cuts(spark, rows, open_cuts, dimensions).where(F.col("key").startswith(F.col("prefix")))
            digits = F.col("key").substr(F.length("prefix") + 1, F.lit(DIGITS))
            bins = (
                inside.groupBy("node", digits.alias("digits"))
                .agg(F.sum("size").alias("weight"), F.min("key").alias("low"), F.max("key").alias("high"))
                .collect()
            )
            for c in open_cuts:
                _narrow(c, [b for b in bins if b["node"] == c.node])
        moved = _with_cuts(spark, rows, list(cuts.values()), dimensions, "left")
        start = F.col("key").substr(F.lit(1), F.length("prefix"))
        right = (start > F.col("prefix")) | (start == F.col("prefix")) & ~F.col("takes")
        # A node's number is its first shard's.
        rows = moved.withColumn("node", F.when(right, F.col("node") + F.col("left_shards")).otherwise(F.col("node"))).select(*rows.columns)
        counts |= {c.node + c.left: len(c.rooms) - c.left for c in cuts.values()} | {c.node: c.left for c in cuts.values()}
    return rows.withColumnRenamed("node", "shard")


def _with_cuts(spark: SparkSession, rows: DataFrame, cuts: list[Cut], dimensions: int, how: str = "inner") -> DataFrame:
    """Rows with the cut of their node; the cut table has a row per node, at most one per shard."""
    table = spark.createDataFrame(
        [(c.node, c.dimension, c.prefix, c.takes, c.left) for c in cuts],
        "node int, dimension int, prefix string, takes boolean, left_shards int",
    )
    return rows.join(F.broadcast(table), "node", how).withColumn("key", _keys(rows, dimensions))


def number_rows(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``slot``, gapless from 0 within each ``group``, without sorting a group in one task.

    Rows are numbered in buckets of about a hundred thousand, each offset by the rows of
    the buckets before it.
    """
    buckets = max(512, rows.count() // 100_000)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    sizes = rows.groupBy(group, "bucket").count()
    offsets = sizes.selectExpr(
        group, "bucket", f"sum(count) OVER (PARTITION BY {group} ORDER BY bucket) - count AS before"
    )
    numbered = rows.selectExpr("*", f"row_number() OVER (PARTITION BY {group}, bucket ORDER BY {order}) - 1 AS own")
    return numbered.join(offsets, [group, "bucket"]).withColumn("slot", F.col("before") + F.col("own")).drop("own", "before", "bucket")


def place_large(groups: DataFrame, shards: int, total: int, rows: int) -> tuple[dict[int, int], list[float]]:
    """Shards of the large groups (content, size, n), and the bytes of room they leave in each shard.

    The largest go first, each to the emptiest shard.  There are at most 2 / LARGE of them
    for each shard, so the list is bounded.
    """
    rooms, placed = [total / shards] * shards, {}
    large = groups.where((F.col("size") > LARGE * total / shards) | (F.col("n") > LARGE * rows / shards))
    for r in large.select("content", "size").orderBy(F.desc("size"), "content").collect():
        shard = max(range(shards), key=rooms.__getitem__)
        placed[r["content"]] = shard
        rooms[shard] -= r["size"]
    return placed, [max(r, 0.0) for r in rooms]


def shard_documents(docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = ("lang", "size")) -> DataFrame:
    """Shard of every document: doc_id, size, text_crc32, shard (0 to shards - 1), slot.

    Size is the text's bytes in UTF-8 plus 1 and is near equal over shards.  Dimensions are
    columns of ``docs`` or ``size``.  Equal texts share a shard, whatever their metadata (the
    group takes the least values); only a group that alone outweighs a shard is spread.
    Large groups are placed first, all others by the k-d tree in the room that is left.
    Null texts have size 1 and null metadata comes first.  Repeated rows are placed each; an
    empty table gives no rows.
    """
    plain = docs.withColumn("size", F.octet_length(text_of()).cast("long") + 1)
    kinds = dict(plain.dtypes)
    places = [position(F.col(d), kinds[d]).alias(f"p{i}") for i, d in enumerate(dimensions)]
    own = plain.select(
        "doc_id", "size", F.crc32(text_of().cast("binary")).alias("text_crc32"), F.xxhash64(text_of()).alias("content"), *places
    )
    own = stored(own, "metadata")
    ends = own.agg(
        F.sum("size").alias("total"),
        F.count("*").alias("rows"),
        *(f(f"p{i}").alias(f"{n}{i}") for i in range(len(places)) for n, f in (("low", F.min), ("high", F.max))),
    ).first()
    total, rows = ends["total"] or 0, ends["rows"]

    def grouped(some: DataFrame) -> DataFrame:
        least = [F.min(f"p{i}").alias(f"p{i}") for i in range(len(places))]
        return some.groupBy("content").agg(F.sum("size").alias("size"), F.count("*").alias("n"), *least)

    groups = stored(grouped(own), "groups")
    spread = [r["content"] for r in groups.where(F.col("size") > total / shards).select("content").collect()]  # fewer than shards
    if spread:
        own = own.withColumn("content", F.when(F.col("content").isin(spread), F.xxhash64("content", "doc_id")).otherwise(F.col("content")))
        groups = stored(grouped(own), "groups")
    placed, rooms = place_large(groups, shards, total, rows)
    scaled = {}
    for i in range(len(places)):
        low, high = ends[f"low{i}"] or 0.0, ends[f"high{i}"] or 0.0
        scaled[f"d{i}"] = (F.col(f"p{i}") - F.lit(low)) / F.lit((high - low) or 1.0)
    large = docs.sparkSession.createDataFrame(list(placed.items()), "content long, shard int")
    small = groups.join(F.broadcast(large), "content", "left_anti").withColumns(scaled).withColumn("node", F.lit(0))
    leaves = kd_shards(small.select("content", "size", "node", *scaled), rooms, len(places)).select("content", "shard")
    # Rows of large groups meet a small table and aren't shuffled; no other content has many rows.
    own = own.join(F.broadcast(large.withColumnRenamed("shard", "fixed")), "content", "left")
    columns = ("doc_id", "size", "text_crc32", "shard")
    first = own.where("fixed IS NOT NULL").withColumn("shard", F.col("fixed")).select(*columns)
    rest = own.where("fixed IS NULL").join(leaves, "content").select(*columns)
    return number_rows(stored(first.union(rest), "shards"), "shard", "doc_id")


def shard_table(spark: SparkSession, base: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    placed = shard_documents(documents(spark, base))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
