"""Coordinated accounts, influence and topics against plain Python over the same rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fedipost.operators.accounts import coordinated_accounts, influential_accounts
from fedipost.operators.graph import components
from fedipost.operators.passages import message_words
from fedipost.operators.statuses import merge_status_edits, parse_instant
from fedipost.operators.topics import _weights, discover_topics
from fedipost.plans import timelines
from fedipost.session import stored


def roots(links):
    """Smallest node reachable from each node."""
    found = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            if (node := todo.pop()) not in found:
                found[node] = start
                todo += links[node]
    return found


def plain_coordinated(rows, minutes=60):
    """Links pair by pair; ``rows`` are (account, seconds, words)."""
    posts = defaultdict(set)
    for account, at, words in rows:
        for i in range(len(words) - 7):
            posts[tuple(words[i : i + 8])].add((account, at))
    links, passages = defaultdict(set), defaultdict(set)
    for passage, found in posts.items():
        for a, s in found:
            for b, t in found:
                if a != b and abs(s - t) <= minutes * 60:
                    links[a].add(b)
                    passages[a].add(passage)
    root = roots(links)
    sizes = Counter(root.values())
    return {(a, root[a], sizes[root[a]], len(links[a]), len(passages[a])) for a in links}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_coordinated_accounts_match_plain_python(spark, request, which):
    base = request.getfixturevalue(which)
    current = merge_status_edits(spark.read.parquet(f"{base}/statuses.parquet")).where("content IS NOT NULL AND account.id IS NOT NULL")
    rows = current.select("account.id", (F.unix_micros(parse_instant("created_at")) / 1e6).alias("at"), message_words("content")).where("at IS NOT NULL")
    assert {tuple(r) for r in timelines.coordinated_accounts(spark, base).collect()} == plain_coordinated([tuple(r) for r in rows.collect()])


def test_coordination_reaches_exactly_one_hour(spark):
    # Made-up posts: seconds after midnight at which accounts post one of three texts.
    texts = ["one two three four five six seven eight nine", "red blue green white black brown grey pink", "too short"]
    posts = [("b", 3599, 0), ("a", 7199, 0), ("c", 10800, 0), ("c", 100, 0), ("d", 14400, 0), ("e", 0, 1), ("e", 60, 1), ("f", 3601, 1), ("g", 5, 2), ("h", 6, 2)]
    rng = random.Random(1)
    posts += [(f"x{rng.randrange(12)}", rng.randrange(80_000), rng.randrange(2)) for _ in range(25)]
    rows = [(str(i), a, datetime.fromtimestamp(1.7e9 // 86400 * 86400 + s).astimezone().isoformat(), texts[t]) for i, (a, s, t) in enumerate(posts)]
    current = spark.createDataFrame(rows, "id string, a string, created_at string, content string").select(
        "id", "created_at", "content", F.struct(F.col("a").alias("id")).alias("account"), F.lit(None).cast("timestamp").alias("first_fetched_at"))
    for some in (current.where("id < 10 AND length(id) = 1"), current):
        ids = {r["id"] for r in some.collect()}
        want = plain_coordinated([(a, s, texts[t].split()) for i, (a, s, t) in enumerate(posts) if str(i) in ids])
        assert {tuple(r) for r in coordinated_accounts(some).collect()} == want
    assert coordinated_accounts(current.limit(0)).count() == 0


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 400)
    edges = [*zip(names[:150], names[1:150]), *((names[200], n) for n in names[201:260]), (7, 7), *((rng.choice(names[260:]), rng.choice(names[260:])) for _ in range(90))]
    links = defaultdict(set)
    for a, b in edges:
        links[a].add(b)
        links[b].add(a)
    got = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(links) and {r["node"]: r["root"] for r in got} == roots(links)


def plain_influence(rows):
    """Mentions and scores by power iteration; ``rows`` are (author, content)."""
    statuses, out, nodes = Counter(), defaultdict(set), set()
    for author, content in rows:
        author = author.lower()
        names = set()
        for tag in re.findall(r"<a\s[^<]*?>", content or ""):
            kind, target = re.search(r'class="([^"]*)"', tag), re.search(r'href="https://[^/"]+/@([^/"]+)"', tag)
            if kind and target and "mention" in kind[1].split():
                names.add(target[1].lower())
        nodes |= {author} | names
        for n in names - {author}:
            statuses[n] += 1
            out[author].add(n)
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        lost = sum(s for n, s in score.items() if n not in out)
        new = dict.fromkeys(nodes, (0.15 + 0.85 * lost) / len(nodes))
        for n, targets in out.items():
            for t in targets:
                new[t] += 0.85 * score[n] / len(targets)
        score = new
    by = Counter(t for targets in out.values() for t in targets)
    return {n: (statuses[n], by[n], score[n]) for n in nodes}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_influence_matches_power_iteration(spark, request, which):
    base = request.getfixturevalue(which)
    rows = merge_status_edits(spark.read.parquet(f"{base}/statuses.parquet")).where("account.username IS NOT NULL").select("account.username", "content").collect()
    want, got = plain_influence(rows), timelines.influential_accounts(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        mentions, by, score = want[r["username"]]
        assert (r["mentions"], r["mentioned_by"]) == (mentions, by) and r["score"] == pytest.approx(score, rel=1e-7)


def test_influence_without_mentions_is_equal(spark):
    rows = spark.createDataFrame([("A", "<p>x</p>"), ("a", None), ("b", '<a class="mention" href="https://h.example/@B">'), (None, "y")], "u string, content string")
    current = rows.select(F.struct(F.col("u").alias("username")).alias("account"), "content")
    assert {tuple(r) for r in influential_accounts(current).collect()} == {("a", 0, 0, 0.5), ("b", 0, 0, 0.5)}
    assert influential_accounts(current.limit(0)).count() == 0


def information(pairs):
    """Mutual information of (topic, term) pairs."""
    both, topics, terms, n = Counter(pairs), Counter(t for t, _ in pairs), Counter(w for _, w in pairs), len(pairs)
    return sum(c / n * math.log(c * n / topics[t] / terms[w]) for (t, w), c in both.items())


def test_topics_find_planted_subjects(spark):
    # Made-up posts: six words of one of four subjects and four common words each.
    rng = random.Random(5)
    posts = [(i, i % 4, [f"s{i % 4}_{rng.randrange(40)}" for _ in range(6)] + [f"c{rng.randrange(50)}" for _ in range(4)]) for i in range(800)]
    posts += [(900, None, []), (901, 0, posts[0][2])]
    table = spark.createDataFrame(posts, "id int, subject int, terms array<string>")
    got, terms = discover_topics(table, "terms", 4)
    rows = {r["id"]: r for r in got.collect()}
    assert len(rows) == len(posts) and rows[900]["topic"] is None and rows[901]["topic"] == rows[0]["topic"]
    pairs = Counter((r["subject"], r["topic"]) for r in rows.values() if r["topic"])
    assert {t for _, t in pairs} == {1, 2, 3, 4}
    assert sum(max(pairs[s, t] for t in range(1, 5)) for s in range(4)) > 0.9 * 800
    assert all(r["term"].startswith("s") for r in terms.where("rank <= 3").collect())
    again, _ = discover_topics(table.repartition(7), "terms", 4)
    assert {r["id"]: r["topic"] for r in again.collect()} == {i: r["topic"] for i, r in rows.items()}
    topic = [rows[i]["topic"] for i in range(800)]
    mixed = rng.sample(topic, 800)
    assert information([(t, w) for t, p in zip(topic, posts) for w in p[2]]) > 1.3 * information([(t, w) for t, p in zip(mixed, posts) for w in p[2]])


def test_topics_of_posts_are_not_broadcast(spark):
    tokens = spark.createDataFrame([(1, "a", 2, 2)], "list long, term string, n long, repeats long")
    topics = spark.createDataFrame([(1, 0)], "list long, topic int")
    with pytest.MonkeyPatch.context() as patch:
        plans = []
        patch.setattr("fedipost.operators.topics.stored", lambda df, purpose: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
        _weights(tokens, topics, 2)
    assert "ShuffledHashJoin" in plans[0] and "Broadcast" not in plans[0]


def test_coordination_stores_passages_as_digests(spark, small):
    kinds = {}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("fedipost.operators.accounts.stored", lambda df, purpose: kinds.update({purpose: dict(df.dtypes)}) or stored(df, purpose))
        timelines.coordinated_accounts(spark, small)
    assert {k["passage"] for k in kinds.values() if "passage" in k} == {"binary"}
