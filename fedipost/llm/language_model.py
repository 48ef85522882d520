"""Score texts with a hashed maximum-entropy language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.llm.common import checkpointed, documents, map_rows, stored, text_of

# The end of a text as a token of its own; no word can equal it.
END = b"\n"
# Word classes: the four languages with most words and all others, each by three frequency bands.
LANGUAGES = 4
BANDS = (8, 0.0001)  # rare: up to 8 times; common: over one in ten thousand tokens
CLASSES = (LANGUAGES + 1) * 3
UNSEEN = CLASSES  # as context only
# A token's code is its class and 24 bits of its word's hash.
HASH = 24
# Within a class, a word is found by two digits of its hash, then by its count among words with both.
DIGITS = 16
# Class features: previous word, the two before it, and the previous pair; words cut to class and 8 bits.
KINDS = 4
CODES = 16 << 8
# Word features (previous word, the one before it, and the pair, with the digit to predict) share hashed rows.
WORD_KINDS = 3
WORD_ROWS = 1 << 16
PRIOR = 10.0
LIMIT = 10.0  # of a weight, either way
ROUNDS = 2
RATE = 0.7
BLOCK_BYTES = 16 << 20
BATCH = 1 << 16
# Tokens scored at a time: their values for all classes or digits stay in a core's cache.
SLICE = 1 << 12
# Tokens a training task reads at least, once all cores have work: every task writes sums of 9 MB.
TASK_TOKENS = 1 << 24


def before(codes: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Codes of the tokens one, two and three places back, for texts laid end to end.

    ``starts`` has each token's distance from its text's first token; what lies before it
    has the code 0.
    """
    back = []
    for k in (1, 2, 3):
        earlier = np.zeros_like(codes)
        earlier[k:] = codes[:-k]
        earlier[starts < k] = 0
        back.append(earlier)
    return back


def features(back: list[np.ndarray]) -> np.ndarray:
    """Numbers of every token's class features, one row per kind."""
    short = [(b >> HASH << 8 | b & 255).astype(np.uint16) for b in back]
    pair = (short[0] >> 8 << 8) | (short[1] >> 8 << 4) | ((short[0] * 31 + short[1]) & 15)
    return np.stack([*short, pair]) + (np.arange(KINDS, dtype=np.uint16) * CODES)[:, None]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Natural log of the softmax of each row, in place; ``LIMIT`` keeps the exponentials in range."""
    logits -= np.log(np.exp(logits) @ np.ones(logits.shape[1], np.float32))[:, None]
    return logits


def class_scores(weights: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Log probability (natural) of each class for each token: a softmax over summed weights."""
    logits = weights.take(found[0], axis=0)
    for row in found[1:]:
        logits += weights.take(row, axis=0)
    return log_softmax(logits)


def digit_scores(
    weights: np.ndarray, usual: np.ndarray, codes: np.ndarray, back: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """For either digit of the tokens' words: the digit, its feature rows, and all digits' log probabilities.

    ``usual`` has the digits' log probabilities without context, by class and first digit.
    """
    klass, high, low = codes >> HASH, codes >> 4 & 15, codes & 15
    contexts = (back[0], back[1], back[0] * 31 + back[1])
    for node, digit in ((klass, high), (16 + klass * DIGITS + high, low)):
        rows = [
            (((c * 2654435761) ^ (node * WORD_KINDS + k) * 2246822519) * 3266489917 >> 16).astype(np.uint16)
            for k, c in enumerate(contexts)
        ]
        logits = usual.take(node, axis=0)
        for row in rows:
            logits += weights.take(row, axis=0)
        yield digit, rows, log_softmax(logits)


def add_columns(total: np.ndarray, found: Iterable[np.ndarray], values: np.ndarray) -> None:
    """Add each column of ``values`` to the columns of ``total`` that each array of ``found`` names."""
    for at in found:
        at = at.astype(np.intp)
        for sums, row in zip(total, values, strict=True):
            sums += np.bincount(at, row, len(sums))


class Sums:
    """What one task adds up for an update, over the seen words of its texts."""

    def __init__(self) -> None:
        self.classes = np.zeros((CLASSES + 1, KINDS * CODES))  # observed minus expected; the last counts tokens
        self.expected = np.zeros((DIGITS, WORD_ROWS))
        self.observed = np.zeros(WORD_ROWS * DIGITS, np.int64)  # the same each time, so counted in the first round only

    def add(self, model: Model, codes: np.ndarray, starts: np.ndarray) -> None:
        back = before(codes, starts)
        seen = codes >> HASH != UNSEEN
        codes, back = codes[seen], [b[seen] for b in back]
        found = features(back)
        errors = np.ones((CLASSES + 1, len(codes)), np.float32)
        expected = np.empty((2, DIGITS, len(codes)), np.float32)
        rows = np.empty((2, WORD_KINDS, len(codes)), np.uint16)
        for start in range(0, len(codes), SLICE):
            part = slice(start, start + SLICE)
            wrong = -np.exp(class_scores(model.classes, found[:, part]))
            wrong[np.arange(len(wrong)), codes[part] >> HASH] += 1
            errors[:-1, part] = wrong.T
            for i, (digit, own, scores) in enumerate(digit_scores(model.words, model.usual, codes[part], [b[part] for b in back])):
                expected[i, :, part] = np.exp(scores).T
                rows[i, :, part] = own
                if model.observed is None:
                    for row in own:
                        np.add.at(self.observed, row * np.int64(DIGITS) + digit, 1)
        add_columns(self.classes, found, errors)
        for own, values in zip(rows, expected, strict=True):
            add_columns(self.expected, own, values)

    def flat(self) -> np.ndarray:
        return np.concatenate([a.astype(np.float32).ravel() for a in (self.classes.T, self.expected.T, self.observed)])


@dataclass
class Model:
    """Weights of the class features and of the word features, and the digits' usual log probabilities."""

    classes: np.ndarray
    words: np.ndarray
    usual: np.ndarray
    observed: np.ndarray | None = None

    def updated(self, total: np.ndarray, share: np.ndarray) -> Model:
        """The model after one update by the corpus's summed ``Sums``.

        Class weights move along the gradient, scaled by each feature's tokens and each
        class's share; word weights by the ratio of observed to expected digits.
        """
        parts = np.split(total, np.cumsum([KINDS * CODES * (CLASSES + 1), WORD_ROWS * DIGITS]))
        classes = parts[0].reshape(-1, CLASSES + 1)
        scale = (classes[:, -1:] + 20) * (share * (1 - share) + 0.02) * KINDS
        expected = parts[1].reshape(-1, DIGITS)
        observed = parts[2].reshape(-1, DIGITS) if self.observed is None else self.observed
        return Model(
            np.clip(self.classes + np.clip(RATE * classes[:, :-1] / scale, -1.5, 1.5), -LIMIT, LIMIT).astype(np.float32),
            np.clip(self.words + RATE * np.log((observed + PRIOR) / (expected + PRIOR)), -LIMIT, LIMIT).astype(np.float32),
            self.usual,
            observed,
        )


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of several texts end to end, distances from each text's start, and text offsets."""
    codes = np.frombuffer(b"".join(texts), "<u4")
    lengths = np.array([len(t) // 4 for t in texts], np.int64)
    offsets = np.cumsum(lengths) - lengths
    return codes, np.arange(len(codes)) - np.repeat(offsets, lengths), offsets


def batches_of(texts: list[bytes], most: int = BATCH) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``most`` tokens each."""
    at = size = 0
    for i, t in enumerate(texts):
        size += len(t) // 4
        if size >= most or i == len(texts) - 1:
            yield at, i + 1
            at, size = i + 1, 0


class _Slots(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = slot = len(self)
        return slot


class _Block:
    """Texts of one task, encoded with word numbers of their own, and the words' counts."""

    def __init__(self, number: int) -> None:
        self.number, self.size, self.slots = number, 0, _Slots()
        self.docs: list[tuple] = []
        self.by_lang: dict[str, list[np.ndarray]] = {}

    def add(self, doc_id: int, held_out: bool, lang: str, text: str) -> None:
        raw = text.encode()
        words = raw.lower().split()
        words.append(END)
        ids = np.fromiter(map(self.slots.__getitem__, words), "<u4", len(words))
        self.docs.append((doc_id, held_out, ids.tobytes()))
        self.size += len(raw) + 1
        if not held_out:
            self.by_lang.setdefault(lang, []).append(ids)

    def rows(self) -> Iterator[dict]:
        """Document rows, then word rows with training count and main language in this block."""
        n = len(self.slots)
        total, most, lang = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        names = ["", *self.by_lang]
        for i, ids in enumerate(self.by_lang.values(), 1):
            own = np.bincount(np.concatenate(ids), minlength=n)
            total += own
            lang[own > most] = i
            most = np.maximum(most, own)
        doc_ids, held, tokens = zip(*self.docs, strict=True)
        none = [None] * len(doc_ids)
        yield {"doc_id": doc_ids, "held_out": held, "tokens": tokens, "word": none, "slot": none, "n": none, "lang": none} | {
            "block": [self.number] * len(doc_ids)
        }
        words = list(self.slots)
        named = np.array(names, object)[lang]
        for at in range(0, n, 100_000):
            part = slice(at, at + 100_000)
            none = [None] * len(words[part])
            yield {"doc_id": none, "held_out": none, "tokens": none, "block": [self.number] * len(none)} | {
                "word": words[part], "slot": np.arange(n, dtype=np.int32)[part], "n": total[part], "lang": named[part]
            }


def encoded_blocks(docs: DataFrame) -> DataFrame:
    """Documents as word numbers, and each block's words: one table with rows of both kinds.

    A block is what one task reads, up to ``BLOCK_BYTES`` of text.  Counting words there
    first leaves one row for a word and block to shuffle, however often it occurs.
    """

    def rows(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        block = _Block(number)
        for b in batches:
            for row in zip(b["doc_id"], b["held_out"], b["lang"], b["text"], strict=True):
                block.add(*row)
                if block.size >= BLOCK_BYTES:
                    yield from block.rows()
                    number += 1
                    block = _Block(number)
        if block.docs:
            yield from block.rows()

    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2
    lang = F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")
    return map_rows(
        docs.select("doc_id", held_out.alias("held_out"), lang.alias("lang"), text_of().alias("text")),
        rows,
        "block long, doc_id long, held_out boolean, tokens binary, word binary, slot int, n long, lang string",
    )


def word_counts(blocks: DataFrame) -> DataFrame:
    """Corpus count and main language of every block's words: block, slot, code, count, lang, first.

    ``first`` marks one row of each word.
    """
    over = "OVER (PARTITION BY word)"
    return blocks.where("word IS NOT NULL").selectExpr(
        "block",
        "slot",
        f"cast(crc32(word) & {(1 << HASH) - 1} AS int) AS code",
        f"sum(n) {over} AS count",
        f"(max(struct(n, lang)) {over}).lang AS lang",
        f"block = min(block) {over} AS first",
    )


def word_class(tokens: int, languages: list[str]) -> Column:
    """Class of a word by its main language and frequency band; unseen words have none."""
    language = F.lit(LANGUAGES)
    for i, name in enumerate(languages):
        language = F.when(F.col("lang") == name, i).otherwise(language)
    band = F.when(F.col("count") <= BANDS[0], 0).when(F.col("count") > BANDS[1] * tokens, 2).otherwise(1)
    return F.when(F.col("count") > 0, language * 3 + band).otherwise(UNSEEN)


def encode(blocks: DataFrame, words: DataFrame, tokens: int, types: int, sums: np.ndarray) -> DataFrame:
    """Join each block's documents with its words: base score, codes, and the words' share among those alike.

    ``sums`` has the words' counts, each plus one, by class and 8 bits of the hash.
    """
    known = 1 - 1 / (1 + sums.sum(axis=1, keepdims=True))  # the rest is for unseen words
    known = np.log10(np.maximum(known, 1e-300) / np.maximum(sums, 1))

    def run(docs: pa.Table, own: pa.Table) -> pa.Table:
        order = np.argsort(own["slot"].to_numpy())
        count, klass, code = (own[c].to_numpy()[order] for c in ("count", "class", "code"))
        codes = (klass << HASH | code).astype("<u4")
        base = np.log10((count + 1) / (tokens + types + 1))
        inside = np.where(count > 0, np.log10(count + 1) + known[np.minimum(klass, CLASSES - 1), code & 255], 0.0)
        ids = [np.frombuffer(t, "<u4") for t in docs["tokens"].to_pylist()]
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "held_out": docs["held_out"],
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "n_known": pa.array([int((count[i] > 0).sum()) for i in ids], pa.int64()),
                "base_score": pa.array([float(base[i].sum()) for i in ids], pa.float64()),
                "inside": pa.array([float(inside[i].sum()) for i in ids], pa.float64()),
                "codes": pa.array([codes[i].tobytes() for i in ids], pa.binary()),
            }
        )

    texts = blocks.where("word IS NULL").select("block", "doc_id", "held_out", "tokens")
    columns = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inside double, codes binary"
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(run, columns)


def _summed(parts: DataFrame, *keys: str) -> DataFrame:
    """Sum the float arrays in ``values`` of each group."""

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), np.float32).astype(np.float64) for v in group["values"])
        return pa.table({k: group[k][:1] for k in keys} | {"values": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    return parts.groupBy(*keys).applyInArrow(add, ", ".join([*(f"{k} int" for k in keys), "values binary"]))


def usual_digits(sums: np.ndarray) -> np.ndarray:
    """Log probabilities of words' digits without context: first digits by class, then second ones by both."""
    both = np.zeros((16, DIGITS, DIGITS))
    both[:CLASSES] = sums.reshape(CLASSES, DIGITS, DIGITS)
    counts = np.concatenate([both.sum(axis=2), both.reshape(-1, DIGITS)]) + 1e-20
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def fit(texts: DataFrame, share: np.ndarray, sums: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Train the model on all training texts; each round is one pass and one update.

    Every task sums up its own texts.  Sums are added in two steps, so no task gathers
    those of all others, and the driver gets one array of fixed size.
    """
    spark = texts.sparkSession
    classes = np.tile(np.log(share + 1e-9) / KINDS, (KINDS * CODES, 1)).astype(np.float32)
    model = Model(classes, np.zeros((WORD_ROWS, DIGITS), np.float32), usual_digits(sums))
    pieces = 64
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(sums.sum()) // TASK_TOKENS)
    training = texts.where("NOT held_out").select("codes").coalesce(tasks)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def rows(batches, shared=shared):
            from pyspark import TaskContext

            total = None
            for b in batches:
                for start, end in batches_of(b["codes"]):
                    total = total or Sums()
                    total.add(shared.value, *laid_out(b["codes"][start:end])[:2])
            if total:
                values = [p.tobytes() for p in np.array_split(total.flat(), pieces)]
                yield {"piece": range(pieces), "task": [TaskContext.get().partitionId() // 64] * pieces, "values": values}

        parts = map_rows(training, rows, "piece int, task int, values binary")
        found = _summed(_summed(parts, "piece", "task"), "piece").collect()
        if not found:
            break
        total = b"".join(bytes(r["values"]) for r in sorted(found, key=lambda r: r["piece"]))
        model = model.updated(np.frombuffer(total, np.float32), share)
    return model


def text_scores(model: Model, rest: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """log10 probability of each text's classes and digits.

    An unseen word may belong to any class, each of which keeps one part in ``rest`` for it.
    """
    codes, starts, offsets = laid_out(texts)
    back = before(codes, starts)
    scores = class_scores(model.classes, features(back))
    target, at = codes >> HASH, np.arange(len(codes))
    each = scores[at, np.minimum(target, CLASSES - 1)].astype(np.float64)
    for digit, _, chances in digit_scores(model.words, model.usual, codes, back):
        each += chances[at, digit]
    unseen = target == UNSEEN
    each[unseen] = np.log((np.exp(scores[unseen]) / rest).sum(axis=1))
    return np.add.reduceat(each, offsets) / np.log(10)


def score_texts(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """log10 probability of every document under a model learnt from the same table.

    Documents whose crc32 of doc_id leaves 2 when divided by 7 are held out from learning.
    Tokens are words, lower-cased in A-Z, and one end.  ``base_score`` is the add-one
    unigram probability.  ``score`` is that of a maximum-entropy model: hashed n-gram and skip
    features of the words before it predict each word's class, then two digits of the word's
    hash within the class; words that share these are told apart by their counts plus one.
    Both scores cover the seen words and one unseen one.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.  Null and
    empty texts are one end token.  A null doc_id counts as empty text, a null language as
    one of its own.  Repeated rows are scored and counted each; an empty table gives no
    rows.
    """
    blocks = stored(encoded_blocks(docs), "blocks")
    words = stored(word_counts(blocks), "words")
    by_lang = words.where("first AND count > 0").groupBy("lang").agg(F.sum("count").alias("n"), F.count("*").alias("types"))
    by_lang = checkpointed(by_lang)
    tokens, types = (v or 0 for v in by_lang.agg(F.sum("n"), F.sum("types")).first())
    languages = [r["lang"] for r in by_lang.orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()]
    words = words.withColumn("class", word_class(tokens, languages))
    alike = words.where("first AND count > 0").groupBy("class", F.expr("code & 255").alias("hash"))
    share, sums = np.zeros(CLASSES), np.zeros((CLASSES, DIGITS * DIGITS))
    for r in alike.agg(F.sum("count").alias("n"), F.count("*").alias("types")).collect():  # a row per class and hash
        share[r["class"]] += r["n"] / tokens
        sums[r["class"], r["hash"]] = r["n"] + r["types"]
    rest = 1 + sums.sum(axis=1)
    texts = stored(encode(blocks, words.drop("lang", "first"), tokens, types, sums), "texts")
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, share, sums, rounds))

    def rows(batches):
        for b in batches:
            parts = [text_scores(model.value, rest, b["codes"][i:j]) for i, j in batches_of(b["codes"])]
            score = np.concatenate(parts) + np.array(b["inside"]) if parts else []
            yield {k: b[k] for k in ("doc_id", "held_out", "n_tokens", "n_known", "base_score")} | {
                "train_tokens": [tokens] * len(score), "score": score
            }

    return map_rows(
        texts,
        rows,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(documents(spark, base))
