"""Near-duplicate documents by SimHash: link fingerprints a few bits apart, group what is linked."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.llm.common import checkpointed, documents, map_rows, stored, text_of
from fedipost.llm.components import components, forest

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text``, lower-cased in A-Z only."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    if len(parts) < words:
        shingles = [b" ".join(parts)]
    else:
        shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # bounds the unpacked bits of a very long text
        block = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the SimHash fingerprint (long, bit pattern) of every document."""

    def rows(batches):
        for b in batches:
            prints = np.array([fingerprint(t, words) for t in b["text"]], np.uint64)
            yield {"doc_id": b["doc_id"], "fingerprint": prints.view(np.int64)}

    return map_rows(docs.select("doc_id", text_of().alias("text")), rows, "doc_id long, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def ball(bits: int) -> list[tuple[int, int]]:
    """(kept bits, flipped bit) of all variants that make fingerprints ``bits`` apart meet.

    Half the radius rounded down, r, joins pairs up to 2r apart.  For an odd radius one
    differing bit is left over: the 64 bits are cut into three blocks, and each variant
    leaves one block out.  Whichever block holds a differing bit, without it the rest
    differs in 2r bits at most, so the two balls of radius r meet.
    """
    if bits not in (1, 3):
        raise ValueError("the maximum distance must be 1 or 3 bits")
    out = []
    for low, high in ((0, 22), (22, 43), (43, 64)):
        kept = ((1 << 64) - 1) ^ ((1 << high) - (1 << low))
        flips = [0] + [1 << i for i in range(64) if not low <= i < high] * (bits // 2)
        out += [(_signed(kept), _signed(f)) for f in flips]
    return out


def close_pairs(keys: np.ndarray, prints: np.ndarray, bits: int) -> dict[int, int]:
    """Links between fingerprints that share a key and differ in at most ``bits`` bits.

    Returned as a forest, each fingerprint with the smallest one it is linked to, so the
    result has one entry per fingerprint, however many pairs a key holds.
    """
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    links: dict[int, int] = {}
    at, step = np.arange(len(keys)), 1
    while True:  # compare each row with the one ``step`` further on, while they share the key
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            return links
        a, b = prints[at], prints[at + step]
        near = (np.bitwise_count(a ^ b) <= bits) & (a != b)
        pairs = np.unique(np.stack([a[near], b[near]], axis=1), axis=0)
        if len(pairs):
            links = forest([*links.items(), *map(tuple, pairs.tolist())])
        step += 1


def linked_prints(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints at most ``bits`` apart."""
    variants = F.array(*(F.struct(F.lit(k).cast("long").alias("kept"), F.lit(f).cast("long").alias("flip")) for k, f in ball(bits)))
    spread = prints.select("fingerprint", F.explode(variants).alias("v")).select(
        F.col("fingerprint").bitwiseAND(F.col("v.kept")).bitwiseXOR(F.col("v.flip")).alias("key"), "fingerprint"
    )

    def run(batches):
        import pyarrow as pa

        batches = list(batches)
        if batches:
            t = pa.Table.from_batches(batches)
            links = close_pairs(t["key"].to_numpy(), t["fingerprint"].to_numpy().view(np.uint64), bits)
            a = np.array(list(links), np.uint64).view(np.int64)
            b = np.array(list(links.values()), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return spread.repartition("key").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (long), component_id.

    Documents are linked when their SimHash fingerprints differ in at most ``bits`` bits;
    component_id is the smallest doc_id reachable over links.  Only distinct fingerprints
    are compared, so equal texts cost no pairs.  Null, empty and blank texts have the
    fingerprint zero and are linked like any other.  Repeated rows come back repeated;
    an empty table gives no rows.  Columns other than doc_id and text are ignored.
    """
    own = stored(fingerprints(docs, words), "fingerprints")
    prints = checkpointed(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(linked_prints(prints, bits)).withColumnRenamed("node", "fingerprint")
    labelled = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    return own.join(labelled.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group and fingerprint (16 hex digits) of every document."""
    found = near_duplicates(documents(spark, base))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
