"""Emoji replacement by short names, longest entry first, left to right.

The emoji table is a fixed, size-checked word list.  It is compiled into one
regular expression whose alternatives are ordered longest first, so at each
position the longest entry wins; text between entries is taken as runs of
characters that cannot start an entry.  Each piece is then mapped through
the table in the same projection, with no shuffle and no Python.  Tables
beyond the size bound take ``convert_by_join`` instead, which looks every
candidate piece up with an equi-join and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedipost.session import bounded_rows

# Above this many entries the single expression grows too large to compile
# well; such tables are refused rather than silently slow.
MAX_EMOJI_ENTRIES = 5_000


def _escape(s: str) -> str:
    return "".join(f"\\x{{{ord(ch):x}}}" for ch in s)


class EmojiTable:
    """A compiled emoji table: the piece pattern and the name of each entry."""

    def __init__(self, entries: dict[str, str]):
        if not entries:
            raise ValueError("emoji table is empty")
        self.names = dict(entries)
        ordered = sorted(entries, key=lambda e: (-len(e), e))
        starts = sorted({e[0] for e in entries})
        start_class = "".join(_escape(ch) for ch in starts)
        self.pattern = (
            "(?s)(?:" + "|".join(_escape(e) for e in ordered) + ")" + f"|[^{start_class}]+|."
        )

    @staticmethod
    def fits(emoji_names: DataFrame) -> bool:
        """True when the table is small enough to compile into one expression."""
        return emoji_names.limit(MAX_EMOJI_ENTRIES + 1).count() <= MAX_EMOJI_ENTRIES

    @classmethod
    def from_frame(cls, emoji_names: DataFrame) -> "EmojiTable":
        rows = bounded_rows(emoji_names.select("emoji", "name").where("emoji IS NOT NULL AND emoji <> ''"),
                            MAX_EMOJI_ENTRIES)
        return cls({r["emoji"]: r["name"] for r in rows})

    def _lookup(self) -> Column:
        keys = list(self.names)
        return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(self.names[k]) for k in keys]))

    def pieces(self, c: Column | str) -> Column:
        """Text split into entries and the runs between them; joining the pieces gives the text."""
        c = F.col(c) if isinstance(c, str) else c
        return F.regexp_extract_all(c, F.lit(self.pattern), 0)

    def convert(self, c: Column | str) -> Column:
        """Each entry replaced by ':' + name + ':'; other characters unchanged."""
        m = self._lookup()
        named = F.transform(
            self.pieces(c),
            lambda p: F.coalesce(F.concat(F.lit(":"), F.element_at(m, p), F.lit(":")), p),
        )
        return F.array_join(named, "")

    def found(self, c: Column | str) -> Column:
        """The entries replaced in the text, in order, repeats included."""
        keys = list(self.names)
        return F.filter(self.pieces(c), lambda p: p.isin(keys))


def emoji_spans(rows: DataFrame, key_cols: list[str], text_col: str, emoji_names: DataFrame) -> DataFrame:
    """``key_cols`` and ``spans``: the entries replaced in each text that has any, for tables of any size.

    Every (position, entry length) of a text is looked up in the table by an
    equi-join; per text the matches are scanned left to right, taking the
    longest entry at each position and skipping what it covers.  Spans hold
    the start, length, entry and name, in text order.
    """
    table = emoji_names.select(F.col("emoji").alias("piece"), "name").where("piece IS NOT NULL AND piece <> ''")
    lengths = [r[0] for r in bounded_rows(table.select(F.char_length("piece")).distinct(), 1000)]
    text = F.col(text_col)
    # Candidate pieces are built as one small array per text, so the exploded
    # rows carry only the pieces, never the whole text.
    pieces = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
            lambda i: F.transform(
                F.array(*[F.lit(n) for n in sorted(lengths)]),
                lambda n: F.struct(i.alias("i"), n.alias("len"), F.substring(text, i, n).alias("piece")),
            ),
        )
    )
    cands = rows.where(text.isNotNull() & (text != "")).select(*key_cols, F.explode(pieces).alias("c")).select(
        *key_cols, "c.i", "c.len", "c.piece"
    ).where(F.char_length("piece") == F.col("len"))
    hits = cands.join(table, "piece").groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct("i", (-F.col("len")).alias("neg_len"), "name", "piece"))).alias("m")
    )
    chosen = hits.select(
        *key_cols,
        F.aggregate(
            "m",
            F.struct(F.lit(1).alias("free"),
                     F.array().cast("array<struct<i:int,len:int,name:string,emoji:string>>").alias("spans")),
            lambda acc, x: F.when(
                x["i"] >= acc["free"],
                F.struct(
                    (x["i"] - x["neg_len"]).alias("free"),
                    F.concat(acc["spans"], F.array(F.struct(x["i"].alias("i"), (-x["neg_len"]).alias("len"),
                                                            x["name"].alias("name"),
                                                            x["piece"].alias("emoji")))).alias("spans"),
                ),
            ).otherwise(acc),
        )["spans"].alias("spans"),
    )
    return chosen


def convert_by_join(rows: DataFrame, key_cols: list[str], text_col: str, emoji_names: DataFrame) -> DataFrame:
    """``key_cols`` and ``result``: the same replacement as ``EmojiTable.convert``, for tables of any size.

    The text is rebuilt from the spans ``emoji_spans`` chooses; texts with no
    match are unchanged.
    """
    text = F.col(text_col)
    chosen = emoji_spans(rows, key_cols, text_col, emoji_names)
    joined = rows.select(*key_cols, text.alias("_t")).join(chosen, list(key_cols), "left")
    rebuilt = F.aggregate(
        F.coalesce(F.col("spans"), F.array().cast("array<struct<i:int,len:int,name:string,emoji:string>>")),
        F.struct(F.lit(1).alias("at"), F.lit("").alias("out")),
        lambda acc, sp: F.struct(
            (sp["i"] + sp["len"]).alias("at"),
            F.concat(acc["out"], F.substring(F.col("_t"), acc["at"], sp["i"] - acc["at"]),
                     F.lit(":"), sp["name"], F.lit(":")).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(F.col("_t"), acc["at"], F.lit(1 << 30))),
    )
    return joined.select(*key_cols, F.when(F.col("_t").isNotNull(), rebuilt).alias("result"))
