"""Graphs stored as edge tables: connected groups and influence scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedipost.session import ensure_checkpoint_dir

DAMPING = 0.85
# Influence is settled once no score changes by a larger share between two checks.
PRECISION = 1e-8
# Steps between two checks.
STEPS = 4


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) with the smallest node it is connected to: node, root.

    Each round replaces all nodes by their smallest neighbour and drops the edges that
    collapse, so the graph shrinks quickly however long its paths are.  Minima are taken
    before the shuffle, so no node's edges meet in one task.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not edges.where("a != b").isEmpty():
        nearest = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")).checkpoint()
        roots = roots.join(nearest, roots["root"] == nearest["a"], "left").select("node", F.coalesce("to", "root").alias("root")).checkpoint()
        moved = edges.join(nearest, "a").select(F.col("to").alias("from"), F.col("b").alias("a"))
        edges = moved.join(nearest, "a").select(F.col("from").alias("a"), F.col("to").alias("b")).where("a != b").distinct().checkpoint()
    return roots


def influence(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Share of attention of every node: node, score; the scores sum to 1.

    ``edges`` has each pair (source, target) once.  A node passes ``DAMPING`` of its score
    on to its targets in equal parts; one without targets passes it to all nodes.  That
    last part only scales all scores alike, so it is left out until the end, and the steps
    need no totals: several run as one job.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    out = edges.groupBy("source").agg(F.count("*").alias("targets"))
    links = edges.join(out, "source").select("source", "target", (F.lit(DAMPING) / F.col("targets")).alias("share")).checkpoint()
    scores = links.select(F.col("target").alias("node")).distinct().withColumn("score", F.lit(1.0)).checkpoint()
    while True:
        before = scores
        for _ in range(STEPS):
            passed = links.join(scores.withColumnRenamed("node", "source"), "source", "left")
            scores = passed.groupBy(F.col("target").alias("node")).agg((1 + F.sum(F.col("share") * F.coalesce("score", F.lit(1.0)))).alias("score"))
        both = scores.join(before.withColumnRenamed("score", "before"), "node").checkpoint()
        scores = both.select("node", "score")
        change = both.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        if change is None or change < PRECISION:
            break
    all_scores = nodes.select("node").distinct().join(scores, "node", "left").select("node", F.coalesce("score", F.lit(1.0)).alias("score"))
    total = all_scores.agg(F.sum("score")).first()[0]
    return all_scores.withColumn("score", F.col("score") / F.lit(total or 1.0))
