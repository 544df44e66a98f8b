"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighyard.llm.frames import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (columns a, b; bigint) the smallest node it is connected to: node, root.

    Each round hangs every node's larger neighbours under the smallest node in its reach, then every node
    and its smaller neighbours under the smallest of these. Long chains halve, so the rounds grow with the
    logarithm of a component's width. Nodes with many neighbours are only ever aggregated to a minimum,
    never gathered. An edge from a node to itself makes it a component of its own.
    """
    edges = edges.select("a", "b").distinct()
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("root"))
    links = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        hung = links.join(least, "a")
        links = cut_lineage(hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            hung.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    rooted = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rooted.select(F.col("root").alias("node"), "root").distinct()
    return rooted.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("root").alias("root"))
