"""Pack tokenized documents into fixed-length training sequences of balanced attention cost."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.llm.common import documents, map_rows, stored, text_of
from fedipost.llm.tokens import tokenizer_file, word_encoder

SEQUENCE_TOKENS = 4096
END_ID = 2
# Tokens packed together: bounds a task's memory, and is far more than one sequence.
GROUP_TOKENS = 1 << 21
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def cost(length: int, linear: float = 1.0, quadratic: float = 1 / 2048) -> float:
    """Estimated training cost of a piece: linear work plus attention within the piece."""
    return linear * length + quadratic * length * length


def assign(lengths: list[int], size: int) -> list[tuple[int, int, int, int]]:
    """Fill whole sequences of ``size`` tokens with pieces whose lengths sum up to them.

    Returns (piece, cut, length, sequence).  Pieces come in descending length; each goes to
    the sequence of lowest cost that has room for it.  One that fits nowhere is cut to fill
    the roomiest sequence, and its rest goes on.  No token of padding is left.
    """
    out, n = [], 0
    rest = []
    for i, length in enumerate(lengths):
        whole = length // size
        out += [(i, k * size, size, n + k) for k in range(whole)]
        n += whole
        if length % size:
            rest.append((length % size, i, whole * size))
    rest.sort(key=lambda p: (-p[0], p[1]))
    room = np.full(sum(r[0] for r in rest) // size, size)
    costs = np.zeros(len(room))
    for length, i, cut in rest:
        while length:
            fits = np.flatnonzero(room >= length)
            to = int(fits[np.argmin(costs[fits])]) if len(fits) else int(np.argmax(room))
            part = min(length, int(room[to]))
            out.append((i, cut, part, n + to))
            room[to] -= part
            costs[to] += cost(part)
            length, cut = length - part, cut + part
    return out


def _split(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
    """Set aside the shortest pieces, the last one cut, so that the others fill whole sequences."""
    over = sum(len(p[2]) for p in pieces) % size
    pieces.sort(key=lambda p: -len(p[2]))
    aside = []
    while over:
        doc, start, ids, total = pieces.pop()
        if len(ids) > over:
            pieces.append((doc, start, ids[:-over], total))
            start, ids = start + len(ids) - over, ids[-over:]
        aside.append((doc, start, ids, total))
        over -= len(ids)
    return pieces, aside


class Packer:
    """Packs pieces (doc_id, start, ids, doc_tokens) group by group within one task."""

    def __init__(self, first_sequence: int, size: int) -> None:
        self.next, self.size = first_sequence, size
        self.held: list[tuple] = []
        self.tokens = 0

    def add(self, piece: tuple) -> dict | None:
        """Take a piece; returns packed rows whenever a group is complete."""
        self.held.append(piece)
        self.tokens += len(piece[2])
        return self.pack() if self.tokens >= GROUP_TOKENS else None

    def pack(self) -> dict:
        """Rows of the whole sequences that the held pieces fill; the rest stays held."""
        pieces, self.held = _split(self.held, self.size)
        self.tokens = sum(len(p[2]) for p in self.held)
        placed = assign([len(p[2]) for p in pieces], self.size)
        rows = [(*pieces[i][:2], pieces[i][2][cut : cut + n], pieces[i][3], cut, self.next + s) for i, cut, n, s in placed]
        self.next += max((s for *_, s in placed), default=-1) + 1
        return self.rows(rows)

    def close(self) -> dict:
        """Rows of one last, partly filled sequence with what is still held."""
        rows = [(doc, start, ids, total, 0, self.next) for doc, start, ids, total in self.held]
        return self.rows(rows)

    def open(self) -> dict:
        """What is still held, with its ids and without a sequence."""
        out = self.close()
        return out | {"sequence_id": [None] * len(self.held), "offset": [None] * len(self.held), "ids": [p[2].tobytes() for p in self.held]}

    @staticmethod
    def rows(placed: list[tuple]) -> dict:
        used: dict[int, int] = {}
        out = {n: [] for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")}
        for doc, start, ids, total, cut, sequence in placed:
            at = used.get(sequence, 0)
            used[sequence] = at + len(ids)
            row = (doc, start + cut, len(ids), zlib.crc32(ids.tobytes()), total, sequence, at, None)
            for column, value in zip(out.values(), row, strict=True):
                column.append(value)
        return out


def _first_sequence(level: int) -> int:
    """Where the running task's sequence numbers begin; no two tasks' ranges meet."""
    from pyspark import TaskContext

    return (level << 62) + (TaskContext.get().partitionId() << 32)


def pack_documents(docs: DataFrame, path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens, one row per piece.

    Each document is its token ids by the tokenizer file ``path`` and the end id.  A task
    packs its own documents in groups, and every sequence it writes is full.  What is left
    over, less than one sequence a task, is packed once more in a few tasks, so padding
    stays below one sequence for each of those.

    Columns: doc_id, start and length of the piece in its document, CRC-32 of its ids
    (little-endian, 32 bits), doc_tokens, sequence_id (unique, not gapless), offset.
    Null and empty texts are documents of one token.  Repeated rows are packed each; an
    empty table gives no rows.  Columns other than doc_id and text are ignored.
    """
    file = tokenizer_file(path)

    def first(batches):
        packer = Packer(_first_sequence(0), size)
        encoder = word_encoder(file)
        for b in batches:
            for doc, ids in zip(b["doc_id"], encoder.encode(b["text"]), strict=True):
                ids = np.append(ids, np.uint32(END_ID))
                if full := packer.add((doc, 0, ids, len(ids))):
                    yield full
        encoder.memo = {}
        yield packer.pack()
        yield packer.open()

    def last(batches):
        packer = Packer(_first_sequence(1), size)
        for b in batches:
            for doc, start, ids, total in zip(b["doc_id"], b["start"], b["ids"], b["doc_tokens"], strict=True):
                if full := packer.add((doc, start, np.frombuffer(ids, "<u4"), total)):
                    yield full
        yield packer.pack()
        yield packer.close()

    packed = stored(map_rows(docs.select("doc_id", text_of().alias("text")), first, PIECES), "packed")
    left = packed.where("sequence_id IS NULL")
    tasks = 1 + (left.agg(F.sum("length")).first()[0] or 0) // (16 * GROUP_TOKENS)
    again = map_rows(left.repartition(int(tasks)), last, PIECES)
    return packed.where("sequence_id IS NOT NULL").unionByName(again).drop("ids")


def pack_sequences(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Pack the whole documents table into sequences of 4096 tokens."""
    return pack_documents(documents(spark, base), path)
