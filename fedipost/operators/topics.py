"""Topics learnt from the terms of posts, each post in one topic.

A topic is a distribution over terms.  Posts move to the topic that makes their terms most
likely, then the topics are counted again, until hardly any post moves.  This raises the
mutual information between topics and terms in every round.  Weights are rounded to
integers, so neither the order of rows nor the number of partitions changes a result.
The lists' topics are joined by shuffles: they grow with the posts, and broadcasting them in
every round would send them all through the driver each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedipost.operators.collection import top_n_per_group
from fedipost.session import stored

TOPICS = 10
ROUNDS = 25
# Learning ends once fewer lists than this share move to another topic.
SETTLED = 0.002
# A topic with a smaller share of the lists gets half of the largest topic's.
LEAST = 0.02


def _weights(tokens: DataFrame, topics: DataFrame, k: int) -> DataFrame:
    """Each term's log probability in every topic, in thousandths."""
    sums = [F.sum(F.when(F.col("topic") == i, F.col("n"))).alias(f"n{i}") for i in range(k)]
    counts = stored(tokens.join(topics.hint("shuffle_hash"), "list").groupBy("term").agg(*sums).fillna(0), "topic-terms")
    total = counts.agg(F.count("*"), *(F.sum(f"n{i}") for i in range(k))).first()
    logs = (F.round(1000 * F.log((F.col(f"n{i}") + 0.1) / F.lit(total[i + 1] + 0.1 * total[0]))).cast("int") for i in range(k))
    return counts.select("term", F.array(*logs).alias("weights"))


def _best(tokens: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """The likeliest topic of every list; ties go to the first."""
    sums = tokens.join(weights, "term").groupBy("list").agg(*(F.sum(F.col("repeats") * F.col("weights")[i]).alias(f"s{i}") for i in range(k)))
    ranked = F.array(*(F.struct((-F.col(f"s{i}")).alias("cost"), F.lit(i).alias("topic")) for i in range(k)))
    return sums.select("list", F.array_min(ranked)["topic"].alias("topic"))


def _refilled(topics: DataFrame, k: int, salt: int) -> tuple[DataFrame, bool]:
    """Topics where one that is too small has taken over half of the largest; whether there was one."""
    sizes = dict.fromkeys(range(k), 0) | {r["topic"]: r["count"] for r in topics.groupBy("topic").count().collect()}
    small, large = min(sizes, key=lambda t: (sizes[t], t)), max(sizes, key=lambda t: (sizes[t], -t))
    if sizes[small] >= LEAST * sum(sizes.values()):
        return topics, False
    half = (F.col("topic") == large) & (F.pmod(F.xxhash64("list", F.lit(salt)), F.lit(2)) == 0)
    return topics.withColumn("topic", F.when(half, small).otherwise(F.col("topic"))), True


def discover_topics(posts: DataFrame, terms: Column | str, k: int = TOPICS, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """``posts`` with a ``topic`` from 1 to ``k``, and the typical terms of each topic.

    ``terms`` is a post's list of terms.  Posts without terms have a null topic, and equal
    lists have the same.  All posts take part in learning, repeated ones as often as they
    occur.  The second table has topic, rank, term and occurrences: terms by how much more
    often the topic uses them than all posts do, weighed by their number.
    """
    terms = F.col(terms) if isinstance(terms, str) else terms
    rows = stored(posts.withColumn("_terms", terms).withColumn("_list", F.when(F.size("_terms") > 0, F.xxhash64("_terms"))), "topic-posts")
    words = rows.where("_list IS NOT NULL").select(F.col("_list").alias("list"), F.explode("_terms").alias("term"))
    lists = rows.where("_list IS NOT NULL").groupBy(F.col("_list").alias("list")).agg(F.count("*").alias("posts"))
    tokens = words.groupBy("list", "term").agg(F.count("*").alias("n")).join(lists, "list")
    tokens = stored(tokens.select("list", "term", "n", (F.col("n") / F.col("posts")).cast("long").alias("repeats")), "topic-tokens")
    # Learning needs no text: weights by 64-bit hashes of the terms take a fraction of the room when broadcast.
    coded = tokens.withColumn("term", F.xxhash64("term"))
    topics = stored(lists.select("list", F.pmod(F.xxhash64("list"), F.lit(k)).cast("int").alias("topic")), "topics")
    number = topics.count()
    for i in range(rounds):
        found = stored(_best(coded, _weights(coded, topics, k), k), "topics")
        moved = found.join(topics.withColumnRenamed("topic", "before").hint("shuffle_hash"), "list").where("topic != before").count()
        topics, again = _refilled(found, k, i) if i < rounds - 1 else (found, False)
        if moved <= SETTLED * number and not again:
            break
    named = rows.join(topics.withColumnRenamed("list", "_list"), "_list", "left").withColumn("topic", F.col("topic") + 1)
    used = tokens.join(topics, "list").groupBy("topic", "term").agg(F.sum("n").alias("occurrences"))
    overall = used.groupBy("term").agg(F.sum("occurrences").alias("overall"))
    sizes = used.groupBy("topic").agg(F.sum("occurrences").alias("size"))
    gain = F.col("occurrences") * F.log(F.col("occurrences") / F.col("overall") / F.col("size"))
    typical = used.join(overall, "term").join(sizes, "topic")
    words_in_all = F.lit(float(used.agg(F.sum("occurrences")).first()[0] or 1))
    typical = typical.withColumn("gain", gain + F.col("occurrences") * F.log(words_in_all))
    ranked = top_n_per_group(typical, ["topic"], [F.desc("gain"), F.asc("term")], 10, "rank", salt_cols=["term"])
    return named.drop("_list", "_terms"), ranked.select((F.col("topic") + 1).alias("topic"), "rank", "term", "occurrences")
