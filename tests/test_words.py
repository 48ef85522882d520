"""Token jobs against brute-force versions that try every dictionary term for every word."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import fields

import duckdb
import pytest
import plain_python as B
from _frames import one_col

from fedipost.operators.spelling import osa_distance
from fedipost.plans import spelling, words
from fedipost.plans.pipeline import CleanOptions, Resources, clean_text, cleaning_word_map, split_joined_words
from fedipost.plans.spelling import correct_spelling, repair_word_boundaries
from fedipost.plans.word_map import apply_map, map_words, repaired_words, split_joined

KEY = ["export_file", "line_no"]


def resources(base):
    con = duckdb.connect()
    terms = dict(con.execute(f"SELECT term, frequency FROM '{base}/term_frequencies.parquet'").fetchall())
    best = {}
    for w, t, f in con.execute(f"SELECT word, tag, frequency FROM '{base}/tag_lexicon.parquet'").fetchall():
        if w not in best or (-f, t) < best[w][0]:
            best[w] = ((-f, t), t)
    lex = {w: v[1] for w, v in best.items()}
    exc = {(f, c): lm for f, c, lm in con.execute(
        f"SELECT form, word_class, lemma FROM '{base}/lemma_exceptions.parquet'").fetchall()}
    lem = set(con.execute(f"SELECT lemma, word_class FROM '{base}/lemmas.parquet'").fetchall())
    posts = con.execute(f"SELECT export_file, line_no, sentiment_text FROM '{base}/post_exports.parquet'").fetchall()
    return terms, lex, exc, lem, posts


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    base = request.getfixturevalue(request.param)
    return base, resources(base)


def _by_key(df):
    return {(r[0], r[1]): r[2] for r in df.collect()}


def test_fix_spelling_equals_brute_force(spark, tables):
    base, (terms, _, _, _, posts) = tables
    got = _by_key(spelling.fix_spelling(spark, base))
    cache = {}
    for f, line, t in posts:
        assert got[(f, line)] == B.fix_spelling(t, terms, cache), t


def test_fix_word_boundaries_equals_brute_force(spark, tables):
    base, (terms, _, _, _, posts) = tables
    got = _by_key(spelling.fix_word_boundaries(spark, base))
    cache = {}
    for f, line, t in posts:
        assert got[(f, line)] == B.fix_word_boundaries(t, terms, cache), t


def test_lemmatize_equals_brute_force(spark, tables):
    base, (_, lex, exc, lem, posts) = tables
    got = _by_key(words.lemmatize_posts(spark, base))
    for f, line, t in posts:
        assert got[(f, line)] == B.lemmatize(t, lex, exc, lem), t


def test_tags_equal_brute_force(spark, tables):
    base, (_, lex, _, _, posts) = tables
    got = {}
    for r in words.tag_parts_of_speech(spark, base).collect():
        got.setdefault((r[0], r[1]), []).append((r[2], r[3], r[4]))
    for f, line, t in posts:
        want = [(i + 1, x, B.tag(x, lex)) for i, x in enumerate(B.tokens(t))]
        assert sorted(got.get((f, line), [])) == want


def test_tokens_rebuild_the_text(spark, small):
    toks = words.tokenize_posts(spark, small).collect()
    by_post = {}
    for r in toks:
        by_post.setdefault((r[0], r[1]), []).append((r[2], r[3]))
    texts = {(r[0], r[1]): r[2] for r in duckdb.sql(
        f"SELECT export_file, line_no, sentiment_text FROM '{small}/post_exports.parquet'").fetchall()}
    for k, parts in by_post.items():
        joined = "".join(tok for _, tok in sorted(parts))
        assert joined == "".join(texts[k].split())


def test_tokenizer_clitics(spark):
    from fedipost.operators.tokens import token_array

    df = one_col(spark, ["don't stop", "it’s OK", "CAN'T", "o'clock", "the drones attacked ships."])
    got = [r[0] for r in df.select(token_array("t")).collect()]
    assert got[0] == ["do", "n't", "stop"]
    assert got[1] == ["it", "’s", "OK"]
    assert got[2] == ["CA", "N'T"]
    assert got[3] == ["o", "'", "clock"]
    assert got[4] == ["the", "drones", "attacked", "ships", "."]


def test_osa_distance_matches_brute_force(spark):
    pairs = [("ca", "abc"), ("abcd", "badc"), ("", "ab"), ("kitten", "sitting"), ("teh", "the"), ("a", "a"),
             ("ïé", "éï"), ("embasy", "embassy")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(osa_distance("a", "b")).collect()]
    assert got == [B.osa(a, b) for a, b in pairs]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_clean_text_all_steps_equals_the_steps_run_one_by_one(spark, request, which):
    base = request.getfixturevalue(which)
    res = Resources.from_tables(spark, base)
    posts = spark.read.parquet(f"{base}/post_exports.parquet")
    patterns = CleanOptions(**{f.name: f.name not in ("fix_spelling", "remove_stopwords", "lemmatize") for f in fields(CleanOptions)})
    step = clean_text(posts, patterns, res)
    for run in (repair_word_boundaries, correct_spelling):
        step = run(step, KEY, "final_text", res.term_frequencies).withColumnRenamed("result", "final_text")
    want = clean_text(step, CleanOptions(remove_stopwords=True, lemmatize=True), res, text_col="final_text")
    got = {tuple(r[:2]): r[2] for r in clean_text(posts, CleanOptions.all_on(), res).collect()}
    assert got == {tuple(r[:2]): r[2] for r in want.collect()}
    assert len(got) == posts.count() and any(got.values())


def test_word_map_gives_what_cleaning_gives(spark, small):
    res = Resources.from_tables(spark, small)
    posts = spark.read.parquet(f"{small}/post_exports.parquet")
    rows = cleaning_word_map(spark, small).collect()
    finals = {r["word"]: r["final_word"] for r in rows}
    assert len(finals) == len(rows) and "" in finals.values()
    kept = sum(r["occurrences"] * len(r["final_word"].split()) for r in rows)
    cleaned = clean_text(posts, CleanOptions.all_on(), res).where("final_text IS NOT NULL").collect()
    assert kept == sum(len(r["final_text"].split()) for r in cleaned)


def test_joined_words_are_cut_like_every_way_tried(spark, small):
    terms = {r["term"]: r["frequency"] for r in spark.read.parquet(f"{small}/term_frequencies.parquet").collect()}

    def ways(word):
        return [()] if not word else [(word[:i], *rest) for i in range(1, len(word) + 1) if word[:i] in terms for rest in ways(word[i:])]

    texts = [r[0] for r in spark.read.parquet(f"{small}/post_exports.parquet").select("sentiment_text").collect() if r[0]]
    counts = Counter(w for t in texts for w in B.WORD.findall(t.lower()))
    want = {}
    for w in counts:
        if w not in terms and B.best_term(w, terms, 1) is None and (cuts := ways(w)):
            want[w] = min(cuts, key=lambda c: (len(c), -math.prod(terms[p] for p in c), [len(p) for p in c]))
    got = split_joined_words(spark, small).collect()
    assert want and {r["word"]: tuple(r["parts"]) for r in got} == want
    assert all(r["occurrences"] == counts[r["word"]] for r in got)
    words = spark.createDataFrame([("stopthewar",), ("stop",), ("xqzj",)], "word string")
    some = spark.createDataFrame([("stop", 9), ("the", 50), ("war", 7), ("thewar", 1)], "term string, frequency long")
    assert [tuple(r["parts"]) for r in split_joined(words, some).collect()] == [("stop", "thewar")]


def test_lemmatize_example(spark):
    from fedipost.plans.words import lemmatize

    lex = spark.createDataFrame([("the", "DT", 10), ("ships", "NNS", 5)], "word string, tag string, frequency long")
    exc = spark.createDataFrame([("children", "n", "child")], "form string, word_class string, lemma string")
    lem = spark.createDataFrame([("drone", "n"), ("ship", "n"), ("attack", "v")], "lemma string, word_class string")
    # Word lists and texts made up for the test.
    rows = spark.createDataFrame([(1, "the drones attacked ships"), (2, ""), (3, None), (4, "children")],
                                 "k int, t string")
    got = {r[0]: r[1] for r in lemmatize(rows, ["k"], "t", lex, exc, lem).collect()}
    assert got == {1: "the drone attack ship", 2: "", 3: None, 4: "child"}


def test_repair_and_correct_equals_the_two_jobs_in_turn(spark, tables):

    base, (terms, _, _, _, posts) = tables
    rows = spark.read.parquet(f"{base}/post_exports.parquet").selectExpr(
        "export_file", "line_no", "lower(sentiment_text) AS text")
    tf = spark.read.parquet(f"{base}/term_frequencies.parquet")
    key = ["export_file", "line_no"]
    words = repaired_words(rows, key, "text", tf)
    fused = _by_key(apply_map(words, key, map_words(words, tf)))
    step = repair_word_boundaries(rows, key, "text", tf)
    chained = _by_key(correct_spelling(step, key, "result", tf))
    assert fused == chained
    cache1, cache2 = {}, {}
    for f, line, t in posts[:200]:
        want = B.fix_spelling(B.fix_word_boundaries(t, terms, cache1), terms, cache2)
        assert fused[(f, line)] == want


def test_emoji_join_path_equals_the_compiled_table(spark, tables):
    from fedipost.operators.emojis import EmojiTable, convert_by_join

    base = tables[0]
    posts = spark.read.parquet(f"{base}/post_exports.parquet")
    names = spark.read.parquet(f"{base}/emoji_names.parquet")
    key = ["export_file", "line_no"]
    a = _by_key(posts.select(*key, EmojiTable.from_frame(names).convert("sentiment_text")))
    b = _by_key(convert_by_join(posts, key, "sentiment_text", names))
    assert a == b


def test_unknown_word_counts_equal_brute_force(spark, tables):
    base, (terms, _, _, _, posts) = tables
    got = {r["word"]: (r["occurrences"], r["posts"], r["correction"], r["distance"])
           for r in spelling.unknown_word_counts(spark, base).collect()}
    occ, rows = {}, {}
    for _, _, t in posts:
        if t is None:
            continue
        ws = [w for w in B.WORD.findall(t.lower()) if w not in terms and not B.DIGIT.search(w)]
        for w in ws:
            occ[w] = occ.get(w, 0) + 1
        for w in set(ws):
            rows[w] = rows.get(w, 0) + 1
    want = {}
    for w in occ:
        best = B.best_term(w, terms)
        want[w] = (occ[w], rows[w], best[0] if best else None, best[1] if best else None)
    assert got == want


def test_emoji_spans_count_like_the_compiled_table(spark, small):
    from pyspark.sql import functions as F

    from fedipost.operators.emojis import EmojiTable, emoji_spans
    from fedipost.plans.corpus import count_values

    posts = spark.read.parquet(f"{small}/post_exports.parquet")
    names = spark.read.parquet(f"{small}/emoji_names.parquet")
    a = count_values(posts.select(EmojiTable.from_frame(names).found("sentiment_text").alias("f")), "f", "e", "n")
    spans = emoji_spans(posts, ["export_file", "line_no"], "sentiment_text", names)
    b = count_values(spans.select(F.transform("spans", lambda sp: sp["emoji"]).alias("f")), "f", "e", "n")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_large_emoji_tables_take_the_join_path(spark, small, monkeypatch):
    from fedipost.operators import emojis

    base_usage = sorted(map(tuple, words.emoji_usage(spark, small).collect()))
    base_topic = sorted(map(tuple, words.emoji_usage_by_topic(spark, small).collect()))
    base_conv = _by_key(words.convert_emojis(spark, small))
    monkeypatch.setattr(emojis, "MAX_EMOJI_ENTRIES", 5)
    assert not emojis.EmojiTable.fits(spark.read.parquet(f"{small}/emoji_names.parquet"))
    assert sorted(map(tuple, words.emoji_usage(spark, small).collect())) == base_usage
    assert sorted(map(tuple, words.emoji_usage_by_topic(spark, small).collect())) == base_topic
    assert _by_key(words.convert_emojis(spark, small)) == base_conv


def test_frequent_tokens_are_not_sorted_for_their_tags(spark, small):
    plan = words.tag_parts_of_speech(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [token" in plan and "SortMergeJoin [token" not in plan
