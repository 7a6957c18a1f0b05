"""Connected components of an edge table, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.durable import durable
from changeflow.llm.hot_keys import join_groups


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of an edge; the component is its smallest node.

    `edges` has two columns of one sortable type, in either direction, with
    repeats allowed. Edges with a null end and edges from a node to itself are
    left out. Every pass ties the neighbours of each node to its smallest
    neighbour, first the larger ones, then the smaller ones, which shortens all
    paths to stars in a number of passes that grows with the logarithm of the
    path length. No task holds all neighbours of a node: minima are aggregated
    before the shuffle, and those of nodes with many edges are sent to the edges.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = durable(edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"), F.count("*").alias("edges"))
        larger = join_groups(links.withColumnRenamed("low", "node"), least, "node", "edges", 2 * state[0]).select("high", F.col("least").alias("low"))
        ties = larger.union(least.where("least < node").select("node", "least")).distinct()  # at most one for each link and each of its ends
        smallest = ties.groupBy("high").agg(F.min("low").alias("least"), F.count("*").alias("edges"))
        smaller = join_groups(ties, smallest, "high", "edges", 3 * state[0]).where("low > least").select("low", "least")
        links = durable(smaller.union(smallest.select("high", "least")).distinct().toDF("high", "low"))
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links.toDF("node", "component").union(links.select("low", "low").distinct())
