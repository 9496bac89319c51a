"""Connected components of a graph that no single machine need hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it is linked with, for each node of the edges `a`, `b`.

    Alternates two steps until nothing changes: each node links its larger neighbours to its smallest neighbour, then
    its smaller ones. Both keep the components and flatten them to stars in about log n rounds. Each round groups with
    partial aggregation and joins, so that a node with very many neighbours is split, and is written to the checkpoint
    folder, which lost executors do not touch. Edges with a null end are left out.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.filter("a IS NOT NULL AND b IS NOT NULL")
    links = nodes.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        counts = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(counts) == state:
            break
        state = tuple(counts)
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.union(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    ends = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
