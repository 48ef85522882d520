"""Exact duplicates, up to white space, found by inserting whole texts into Patricia tries."""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.llm.common import documents, map_rows, text_of

# Bytes that one task holds before it spills a subtree, and those a node takes besides its text.
MEMORY = 64 << 20
NODE = 700


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two byte strings."""
    high = min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    low = 0
    while high - low > 1:
        mid = (low + high) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid
    return low


class _Node:
    __slots__ = ("children", "label", "spill", "value")

    def __init__(self, label: bytes, value: object = None) -> None:
        self.label, self.value, self.spill = label, value, None
        self.children: dict[int, _Node] = {}


class Trie:
    """A compressed radix trie from byte strings to values, of bounded memory.

    Each edge holds the bytes up to the next branch.  Equal keys meet in one node, where
    ``merge`` combines their values.  When the keys held take more than ``memory`` bytes,
    the heaviest subtree below the first branch moves to a temporary file, with what was
    spilled from inside it; later keys that lead there are appended to it, and it is read
    back as a trie of its own.
    """

    def __init__(self, merge: Callable, memory: int = MEMORY) -> None:
        self.root, self.merge, self.memory, self.held = _Node(b""), merge, memory, 0

    def insert(self, key: bytes, value: object) -> None:
        """Add ``value`` under ``key``."""
        node, at = self.root, 0
        while node.spill is None:
            if at == len(key):
                node.value = value if node.value is None else self.merge(node.value, value)
                return
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = _Node(key[at:], value)
                self.held += len(key) - at + NODE
                if self.held > self.memory:
                    self._spill()
                return
            same = len(child.label) if key.startswith(child.label, at) else _common(child.label, key[at:])
            if same < len(child.label):
                upper = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[key[at]] = child = upper
                self.held += NODE
            node, at = child, at + same
        pickle.dump((key[at:], value), node.spill)

    def _spill(self) -> None:
        top = self.root
        while top.value is None and len(top.children) == 1:
            top = next(iter(top.children.values()))
        inside = [c for c in top.children.values() if c.spill is None]
        if top.spill is not None or len(top.children) + (top.value is not None) < 2 or not inside:
            return
        weights = [sum(len(n.label) + NODE for n in _below(c)) for c in inside]
        heaviest = inside[weights.index(max(weights))]
        file = tempfile.TemporaryFile()
        for prefix, node in _walk(heaviest, b""):
            below = prefix[len(heaviest.label) :]
            if node.value is not None:
                pickle.dump((below, node.value), file)
            if node.spill is not None:
                for key, value in _read(node.spill):
                    pickle.dump((below + key, value), file)
        heaviest.value, heaviest.children, heaviest.spill = None, {}, file
        self.held -= max(weights)

    def items(self) -> Iterator[tuple[bytes, object]]:
        """All keys with their merged values; spilled subtrees follow one at a time."""
        spilled = []
        for prefix, node in _walk(self.root, b""):
            if node.spill is not None:
                spilled.append((prefix, node.spill))
            elif node.value is not None:
                yield prefix, node.value
        self.root = _Node(b"")
        for prefix, file in spilled:
            part = Trie(self.merge, self.memory)
            for key, value in _read(file):
                part.insert(key, value)
            for key, value in part.items():
                yield prefix + key, value


def _walk(node: _Node, above: bytes) -> Iterator[tuple[bytes, _Node]]:
    todo = [(above + node.label, node)]
    while todo:
        prefix, node = todo.pop()
        yield prefix, node
        todo += [(prefix + c.label, c) for c in node.children.values()]


def _below(node: _Node) -> Iterator[_Node]:
    todo = [node]
    while todo:
        yield (node := todo.pop())
        todo += node.children.values()


def _read(file: BinaryIO) -> Iterator[tuple[bytes, object]]:
    """Keys and values of a spilled subtree, relative to its place; the file is gone afterwards."""
    with file:
        file.seek(0)
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def normalized(text: Column) -> Column:
    """``text`` with every run of white space as one space."""
    return F.regexp_replace(text, r"[\t-\r][\x20\t-\r]*|\x20[\x20\t-\r]+", " ")


def _merged(a: tuple, b: tuple) -> tuple:
    ids = [x for x in (a[0], b[0]) if x is not None]
    return min(ids, default=None), a[1] + b[1], a[2]


def _owners(texts: DataFrame, memory: int) -> DataFrame:
    """One row per distinct text of each partition: its smallest doc_id and number of copies."""

    def rows(batches):
        trie = Trie(_merged, memory)
        for b in batches:
            for text, *value in zip(b["text"], b["doc_id"], b["copies"], b["text_sha256"], strict=True):
                trie.insert(text, tuple(value))
        batch, size = [], 0
        for text, value in trie.items():
            batch.append((text, *value))
            size += len(text)
            if size > 8 << 20 or len(batch) == 10_000:
                yield dict(zip(("text", "doc_id", "copies", "text_sha256"), zip(*batch, strict=True), strict=True))
                batch, size = [], 0
        if batch:
            yield dict(zip(("text", "doc_id", "copies", "text_sha256"), zip(*batch, strict=True), strict=True))

    columns = texts.select("text", "doc_id", "copies", "text_sha256")
    return map_rows(columns, rows, "text binary, doc_id long, copies long, text_sha256 string")


def exact_duplicates(docs: DataFrame, memory: int = MEMORY) -> DataFrame:
    """Groups of equal texts: doc_id, keep_id, group_size, kept, text_sha256, a row per document.

    Texts are equal when they are the same bytes once every run of white space is one
    space.  Each task first merges its own copies in a trie, so a text that fills a third
    of the table reaches the next step as one row per task.  Those rows are dealt out by
    length and content hash, and a second trie finds the smallest doc_id of each text.

    Null texts count as empty.  Of equal texts the smallest doc_id is kept; rows that
    repeat a doc_id share its fate.  An empty table gives no rows.  Columns other than
    doc_id and text are ignored.
    """
    whole = docs.select("doc_id", normalized(text_of()).alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    texts = whole.select(F.col("text").cast("binary").alias("text"), "doc_id", F.lit(1).cast("long").alias("copies"), digest)
    dealt = _owners(texts, memory).repartition(F.octet_length("text"), F.xxhash64("text"))
    groups = _owners(dealt, memory).where("copies > 1").select("text_sha256", F.col("doc_id").alias("keep_id"), "copies")
    return (
        whole.select("doc_id", digest)
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("copies").isNull()).alias("kept"),
            "text_sha256",
        )
    )


def find_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The document that stays for every document, by exact text up to white space."""
    return exact_duplicates(documents(spark, base))
