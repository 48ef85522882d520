"""Tokenize with a public tokenizer's file, at corpus speed and for documents of any length."""

from __future__ import annotations

import functools
import gc
import os
import re
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fedipost.llm.common import documents, map_rows, text_of

# Words a worker remembers; at about 200 bytes each.
MEMO_WORDS = 600_000
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
LIMIT_TOKENS = 2048
# Small letters of Latin-1 in UTF-8.
_SMALL_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer in the ``tokenizers`` file ``path``, once per worker."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


class WordEncoder:
    """Token ids by word, for tokenizers that drop white space and never join across it.

    The library encodes each new word once; its ids are remembered.  Such a tokenizer
    gives a text the ids of its words in order, so the result is the library's own.

    Most new words are known ones with a capital or a comma.  A tokenizer that lower-cases
    and cuts between letters and punctuation gives them the known word's ids and the mark's,
    which is tried out when the encoder is made.
    """

    def __init__(self, path: str, words: int = MEMO_WORDS) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.words = load_tokenizer(path), words
        self.memo: dict[bytes, bytes] = {}
        # Small letters need no normalizing or cutting, which take most of the time.
        self.letters = Tokenizer.from_str(self.tokenizer.to_str())
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain, odd = self._ids(self.letters, ["trial", "été"]), self._ids(self.tokenizer, ["trial", "été", "Trial.,", ".,"])
        self.cuts = odd[:2] == plain and odd[2] == plain[0] + odd[3]

    @staticmethod
    def _ids(tokenizer, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_new(self, tokenizer, words: list[bytes]) -> None:
        for at in range(0, len(words), 5_000):
            part = words[at : at + 5_000]
            self.memo.update(zip(part, self._ids(tokenizer, [w.decode() for w in part]), strict=True))

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encode all words of ``texts`` that are not known yet."""
        new = set().union(*texts).difference(self.memo)
        if len(self.memo) + len(new) > self.words:
            self.memo = {}
            new = set().union(*texts)
        if not self.cuts:
            return self._encode_new(self.tokenizer, list(new))
        cores, others, marked = set(), [], []
        for w in new:
            core = w.lower().rstrip(b".,")
            if _SMALL_LETTERS(core):
                cores.add(core)
                if core != w:
                    marked.append((w, core, w[len(core) :]))
            else:
                others.append(w)
        others += {m for _, _, m in marked if m}.difference(self.memo, others)
        self._encode_new(self.letters, list(cores.difference(self.memo)))
        self._encode_new(self.tokenizer, others)
        memo = self.memo
        memo.update([(w, memo[core] + memo[mark] if mark else memo[core]) for w, core, mark in marked])

    def encode(self, texts: list[str], block: int = 1 << 20):
        """The ids of each text as an array of 32-bit numbers, in order."""
        at = 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and size < block:
                size += len(texts[end])
                end += 1
            gc.disable()  # millions of words without cycles: looking for some takes a third of the time
            try:
                words = [t.encode().split() for t in texts[at:end]]
                self.learn(words)
            finally:
                gc.enable()
            for w in words:
                yield np.frombuffer(b"".join(map(self.memo.__getitem__, w)), "<u4")
            at = end


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's own encoder, kept from task to task; each task forgets its words at its end."""
    return WordEncoder(path)


def splice_point(text: str, left: list[tuple], right: list[tuple], agree: int) -> tuple[int, int] | None:
    """Where two encodings of overlapping chunks can be joined: token indexes in both.

    Tokens are (id, start, end) in ``text``.  A boundary is stable when it lies at white
    space, which no token crosses, and the ``agree`` tokens on each side of it are the same
    in both encodings, so neither chunk's edge reaches it.
    """
    where = {t: i for i, t in enumerate(right)}
    run = 0
    for i, t in enumerate(left):
        j = where.get(t)
        follows = j is not None and run > 0 and right[j - 1] == left[i - 1]
        run = run + 1 if follows else int(j is not None)
        if run >= 2 * agree:
            at = left[i + 1 - agree][1]
            if text[at].isspace() or text[at - 1].isspace():
                return i + 1 - agree, j + 1 - agree
    return None


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS, agree: int = 4) -> int:
    """Number of tokens of ``text``, from overlapping chunks of ``chunk`` characters.

    Each chunk starts before the end of the one before.  The two are joined at a boundary
    that is stable in both; without one the overlap doubles, and once it covers the last
    chunk, that chunk is encoded anew at twice its length.
    """

    def encode(start: int, end: int) -> list[tuple]:
        e = tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(i, a + start, b + start) for i, (a, b) in zip(e.ids, e.offsets, strict=True)]

    first, end = 0, min(chunk, len(text))  # of the last chunk
    done, tail = 0, encode(first, end)  # tokens counted for good, and those of the last chunk
    while end < len(text):
        back, joint = overlap, None
        while joint is None and end - back > first:
            start, new_end = end - back, min(end + chunk, len(text))
            right = encode(start, new_end)
            skip = next((i for i, t in enumerate(tail) if t[1] >= start), len(tail))
            joint = splice_point(text, tail[skip:], right, agree)
            back *= 2
        if joint:
            done += skip + joint[0]
            tail = right[joint[1] :]
            first, end = tail[0][1], new_end
        else:
            end = min(first + 2 * (end - first), len(text))
            tail = encode(first, end)
    return done + len(tail)


def count_tokens(docs: DataFrame, path: str | None = None, by_word: bool = True, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Bytes and tokens of every document: doc_id, n_bytes, n_tokens.

    Counts are those of the tokenizer file ``path`` without special tokens at the ends,
    truncation or padding.  Documents longer than ``chunk`` characters are encoded in
    overlapping chunks, so a task's memory doesn't grow with them.  ``by_word`` encodes the
    others through remembered words; it holds for tokenizers that drop white space.

    Null texts count as empty, with 0 bytes and tokens.  Repeated rows are counted each;
    an empty table gives no rows.  Columns other than doc_id and text are ignored.
    """
    file = tokenizer_file(path)

    def rows(batches):
        tokenizer = load_tokenizer(file)
        for b in batches:
            counts = [count_long(tokenizer, t, chunk) if len(t) > chunk else None for t in b["text"]]
            short = [t for t in b["text"] if len(t) <= chunk]
            if by_word:
                sizes = (len(ids) for ids in word_encoder(file).encode(short))
            else:
                sizes = (len(e.ids) for e in tokenizer.encode_batch_fast(short, add_special_tokens=False))
            yield {
                "doc_id": b["doc_id"],
                "n_bytes": [len(t.encode()) for t in b["text"]],
                "n_tokens": [next(sizes) if n is None else n for n in counts],
            }
        if by_word:
            word_encoder(file).memo = {}

    return map_rows(docs.select("doc_id", text_of().alias("text")), rows, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, base: str, path: str | None = None, limit: int = LIMIT_TOKENS) -> DataFrame:
    """Token count of every document, and whether it exceeds ``limit``."""
    return count_tokens(documents(spark, base), path).selectExpr("*", f"n_tokens > {int(limit)} AS over_limit")
