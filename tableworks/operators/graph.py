"""Graphs held as tables of links: connected components and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links(a, b)`` can reach, as ``(node, root)``.

    Each round hangs the neighbours of every node under the smallest of them, first the
    larger neighbours and then the smaller ones, until every component is a star around
    its smallest node. The number of links never grows, and the number of rounds grows
    with the logarithm of the longest path. Null nodes and links of a node to itself are
    ignored, repeated links count once. Roots themselves are not listed.
    """
    spark = links.sparkSession
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    pairs = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = state(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("top"))
        pairs = both.join(smallest, "node").where(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("top").alias("root")).distinct()
        pairs = pairs.checkpoint()
        smallest = pairs.groupBy("node").agg(F.min("root").alias("top"))
        moved = pairs.join(smallest, "node").where(F.col("root") != F.col("top")).select(F.col("root").alias("node"), F.col("top").alias("root"))
        pairs = moved.unionByName(smallest.withColumnRenamed("top", "root")).distinct().checkpoint()
        after = state(pairs)
        if after == before:
            return pairs
        before = after


def influence(links: DataFrame, follow: float = 0.85, error: float = 0.001, max_rounds: int = 200) -> DataFrame:
    """The influence of each node of ``links(a, b, weight)`` as ``(node, influence)``; the values sum to 1.

    A node passes the share ``follow`` of its influence on to the nodes it links to, by
    weight, and the rest to all nodes equally; a node without links out passes all of it to
    everyone. Rounds go on until no value can be off by more than the relative ``error``.
    There is one link at most for each pair, and none with a null end.
    """
    spark = links.sparkSession
    spark.sparkContext.setCheckpointDir(shared_dir(spark))
    out = links.groupBy("a").agg(F.sum("weight").alias("total"))
    shares = links.join(out, "a").select("a", "b", (F.col("weight") / F.col("total")).alias("share")).checkpoint()
    nodes = shares.select(F.col("a").alias("node")).union(shares.select("b")).distinct().checkpoint()
    count = nodes.count()
    ranks = nodes.withColumn("influence", F.lit(1.0 / max(count, 1)))
    for _ in range(max_rounds if count else 0):
        received = shares.join(ranks, F.col("a") == F.col("node")).groupBy(F.col("b").alias("node")).agg(F.sum(F.col("influence") * F.col("share")).alias("received"))
        state = ranks.join(received, "node", "left").select("node", F.col("influence").alias("old"), F.coalesce("received", F.lit(0.0)).alias("received")).checkpoint()
        # What no link carried came from nodes without links out.
        everyone = (1 - follow + follow * (1 - state.agg(F.sum("received")).first()[0])) / count
        ranks = state.select("node", (everyone + follow * F.col("received")).alias("influence"), "old")
        change = ranks.agg(F.max(F.abs(F.col("influence") - F.col("old")) / F.col("influence"))).first()[0]
        ranks = ranks.drop("old")
        if change * follow / (1 - follow) <= error:
            break
    return ranks
