"""Remove long strings that occur more than once, found by suffix order in blocks of text that share content."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.llm.common import documents, map_rows, stored

# Bytes a repeated string has at least.
LENGTH = 200
# Bytes read at once while sampling; 2^20 positions must hold a block and what overlaps it.
BLOCK = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
# Contexts sorted together, and contexts with one anchor above which their strings are counted instead.
TOGETHER = 8_000
CROWD = 2_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS: dict[int, np.ndarray] = {}


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64 for every place in a block."""
    if base not in _WORDS:
        out = np.ones(int(PLACE) + 2, np.uint64)
        np.multiply.accumulate(np.full(len(out) - 1, base, np.uint64), out=out[1:])
        _WORDS[base] = out
    return _WORDS[base]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Hashes:
    """Hashes of any part of a block of bytes, from running sums of a polynomial hash."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(int(_ODD))[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of the bytes from each ``start`` to its ``end``."""
        return _mixed((self.sums[end] - self.sums[start]) * _powers(pow(int(_ODD), -1, 1 << 64))[start])


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Group the strings of ``length`` bytes of each text by an anchor that depends on their bytes alone.

    ``data`` holds texts one after another, which end at ``ends``.  A string's anchor is its
    part of a quarter of the length with the smallest hash.  Strings that follow each other
    mostly share it: one row gives the first of them, their number, the hash of the anchor
    and the hash of their context, which is all bytes they cover and the anchor's place.
    """
    size = length // 4
    hashes = Hashes(data)
    part = hashes.of(slice(0, len(data) - size + 1), slice(size, None))
    least = (part & ~PLACE) | np.arange(len(part), dtype=np.uint64)
    window, done = length - size + 1, 1
    while done < window:
        step = min(done, window - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    place = (least & PLACE).astype(np.int64)
    fits = np.zeros(len(place), bool)
    begin = np.concatenate([[0], ends[:-1]])
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    for b, e in zip(begin.tolist(), ends.tolist(), strict=True):
        fits[b : max(b, e - length + 1)] = True
        if b < len(new):
            new[b] = True
    first = np.flatnonzero(new & fits)
    # Strings that run over the end of a text end a group as well.
    count = np.diff(np.concatenate([[0], np.cumsum(fits)])[np.append(first, len(fits))])
    context = hashes.of(first, first + count + length - 1) + (place[first] - first).astype(np.uint64)
    return {"first": first, "count": count, "anchor": part[place[first]], "context": context}


def sample(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of every text: anchor, context, doc_id, start, count (see ``anchors``)."""

    def rows(batches):
        held, keys, begins, size = [], [], [], 0

        def flush():
            ends = np.cumsum([len(t) for t in held])
            found = anchors(np.frombuffer(b"".join(held), np.uint8), ends, length)
            text = np.searchsorted(ends, found["first"], side="right")
            start = found["first"] - np.concatenate([[0], ends])[text] + np.array(begins)[text]
            yield {"anchor": found["anchor"].view(np.int64), "context": found["context"].view(np.int64),
                   "doc_id": pa.array(keys, pa.int64()).take(pa.array(text)), "start": start, "count": found["count"]}

        for b in batches:
            for doc_id, text in zip(b["doc_id"], b["text"], strict=True):
                for at in range(0, len(text) - length + 1, BLOCK - length):
                    held.append(text[at : at + BLOCK - 1])
                    keys.append(doc_id)
                    begins.append(at)
                    size += len(held[-1])
                    if size > BLOCK:
                        yield from flush()
                        held, keys, begins, size = [], [], [], 0
        if held:
            yield from flush()

    texts = docs.select("doc_id", _bytes().alias("text"))
    return map_rows(texts, rows, "anchor long, context long, doc_id long, start long, count long")


def _place() -> Column:
    """Order of strings in the corpus; texts without doc_id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "start")


def _bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def repeated(data: np.ndarray, starts: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` (rising) occur at another of them.

    Suffixes are put in order by their first 8 bytes, then by twice as many each time.  In
    that order the nearest suffix with a smaller place on either side holds the longest
    earlier match, and the nearest with a larger place the longest later one.  With
    ``keep_first`` only strings with an earlier match count.
    """
    padded = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    n = len(data)
    rank = np.zeros(n, np.uint64)
    for i in range(8):
        rank = (rank << np.uint64(8)) | padded[i : n + i]
    size = 8
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while size * 2 <= length:
        rank = np.unique((rank << np.uint64(32)) | np.append(rank[size:], np.zeros(size, np.uint64))[:n], return_inverse=True)[1].astype(np.uint64)
        size *= 2
    key = (rank[starts] << np.uint64(32)) | rank[starts + length - size]
    order = np.argsort(key, kind="stable")
    same = np.append(False, key[order][1:] == key[order][:-1])
    found = np.zeros(len(starts), bool)
    for place in (order,) if keep_first else (order, -order):
        for side in (1, -1):
            found[order] |= _has_smaller(place[::side], np.append(False, same[1:][::side]))[::side]
    return found


def _has_smaller(place: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Whether the nearest smaller place before each one is reached through suffixes that are the ``same``."""
    near = np.arange(-1, len(place) - 1)
    joined = same.copy()
    open_ = np.flatnonzero(joined & (place[near] > place))
    while len(open_):
        over = near[open_]
        joined[open_], near[open_] = joined[over], near[over]
        open_ = open_[joined[open_] & (place[near[open_]] > place[open_])]
    return joined


def _copies(rows: DataFrame, keep_first: bool) -> DataFrame:
    """Rows whose anchor and context occur again; with ``keep_first`` not the first of them."""
    key = ["anchor", "context"]
    again = rows.groupBy(*key).agg(F.count("*").alias("copies"), F.min(_place()).alias("earliest"))
    found = rows.join(again.where("copies > 1"), key)
    return found.where(_place() != F.col("earliest")) if keep_first else found


def _slices(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Contexts with their bytes, and those of crowded anchors as single strings with two hashes."""

    def rows(batches):
        for b in batches:
            out = {c: [] for c in ("anchor", "context", "doc_id", "start", "count", "body")}
            for doc_id, text, contexts in zip(b["doc_id"], b["text"], b["contexts"], strict=True):
                for c in contexts:
                    start, count = c["start"], c["count"]
                    body = text[start : start + count + length - 1]
                    if c["crowded"]:
                        hashes, place = Hashes(np.frombuffer(body, np.uint8)), np.arange(count)
                        plain = hashes.of(place, place + length)
                        mirrored = Hashes(np.frombuffer(body, np.uint8)[::-1]).of(count - 1 - place, count - 1 - place + length)
                        row = (plain.view(np.int64).tolist(), mirrored.view(np.int64).tolist(), [doc_id] * count, range(start, start + count), [1] * count, [None] * count)
                    else:
                        row = ([c["anchor"]], [c["context"]], [doc_id], [start], [count], [body])
                    for column, values in zip(out.values(), row, strict=True):
                        column.extend(values)
            yield out

    fields = F.struct("start", "count", "anchor", "context", "crowded")
    lists = wanted.groupBy("doc_id").agg(F.collect_list(fields).alias("contexts"))
    texts = docs.select("doc_id", _bytes().alias("text")).join(lists, "doc_id")
    return map_rows(texts, rows, "anchor long, context long, doc_id long, start long, count long, body binary")


def find_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Runs of strings of ``length`` bytes that occur elsewhere too: doc_id, start (of the first one), count."""
    places = sample(docs, length)
    # Stored, so that Spark deals the join out anew and can split a common anchor.
    shared = stored(places.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    places = stored(places.join(shared, "anchor", "left_semi"), "shared-places")
    contexts = places.groupBy("anchor", "context").agg(F.min(_place()).alias("c"), F.first("count").alias("count"), F.count("*").alias("copies"))
    contexts = stored(contexts.select("anchor", "context", "c.doc_id", "c.start", "count", "copies"), "contexts")
    mixed = contexts.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where("n > 1")
    if not keep_first:  # contexts that are all repeated go anyway
        mixed = mixed.where("least = 1")
    wanted = stored(contexts.join(mixed, "anchor").withColumn("crowded", F.col("n") > CROWD), "mixed-contexts")
    slices = stored(_slices(docs, wanted, length), "slices")
    buckets = wanted.where("NOT crowded").count() // TOGETHER + 1

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        count, begin = group["count"].to_numpy(), group["start"].to_numpy()
        bodies = group["body"].to_pylist()
        at = np.concatenate([[0], np.cumsum([len(b) for b in bodies])[:-1]])
        row = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        found = repeated(np.frombuffer(b"".join(bodies), np.uint8), at[row] + inner, length, keep_first)
        opens = found & ~(np.append(False, found[:-1]) & (inner > 0))
        run = np.flatnonzero(opens)
        sizes = np.add.reduceat(found, run) if len(run) else run
        return pa.table({"doc_id": group["doc_id"].take(pa.array(row[run])), "start": begin[row[run]] + inner[run], "count": sizes.astype(np.int64)})

    bucket = F.pmod(F.xxhash64("anchor"), F.lit(buckets))
    span = ["doc_id", "start", "count"]
    partly = slices.where("body IS NOT NULL").groupBy(bucket).applyInArrow(compare, "doc_id long, start long, count long")
    whole = _copies(places, keep_first).select(span)
    return whole.unionByName(partly).unionByName(_copies(slices.where("body IS NULL"), keep_first).select(span))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Cut repeated strings out of every text: doc_id, n_bytes, removed, kept.

    Texts are taken as UTF-8 bytes.  Every byte goes that is covered by a string of ``length``
    bytes (16 at least) that also starts at an earlier place, in the same text or one of
    smaller doc_id; without ``keep_first``, at any other place.  Strings overlap freely and
    are judged on the input.  ``removed`` lists the runs cut out as (start, end), and
    ``kept`` is what is left, which may be cut inside a character.

    Equal strings always share an anchor, so only texts around anchors that occur more than
    once are compared.  Equal contexts are merged first; the others are dealt out by anchor
    and compared in suffix order.  Contexts of a very common anchor are cut into their
    strings, and these counted, so no task holds them all.

    Null texts count as empty.  Repeated rows are copies of each other, but have the same place,
    so that ``keep_first`` keeps all of them.  Rows without doc_id lose nothing.  An empty
    table gives no rows.  Other columns are ignored.
    """

    def rows(batches):
        for b in batches:
            out = {"doc_id": b["doc_id"], "n_bytes": [len(t) for t in b["text"]], "removed": [], "kept": []}
            for text, runs in zip(b["text"], b["runs"], strict=True):
                merged: list[dict[str, int]] = []
                for start, end in sorted((r["start"], r["start"] + r["count"] + length - 1) for r in runs or []):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for r in merged for x in (r["start"], r["end"])), len(text)]
                out["removed"].append(merged)
                out["kept"].append(b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2], strict=True)))
            yield out

    runs = find_repeats(docs, length, keep_first).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    texts = docs.select("doc_id", _bytes().alias("text")).join(stored(runs, "runs"), "doc_id", "left")
    return map_rows(texts, rows, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def remove_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once all strings of 200 bytes that occur more than once are cut out, first copies too."""
    found = remove_repeats(documents(spark, base), keep_first=False)
    return found.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
