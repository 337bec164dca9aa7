"""Connected components of a graph given as an edge table.

Alternating star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every round hangs each node's larger neighbours,
then its smaller ones, on the smallest neighbour, until only stars around the
component minimum remain. Before each round every task contracts the edges that
it reads, so that only links between tasks need shuffles. No step raises the
smaller end of an edge or adds edges, so the rounds end. Every round is written
to the shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.joins import materialize

NODES_AT_ONCE = 500_000  # nodes that a task holds while it contracts edges


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links each node to the smallest one that it reaches over the edges of the same portion."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = parent.setdefault(node, node)
        while parent[top] != top:
            top = parent[top]
        while node != top:
            parent[node], node = top, parent[node]
        return top

    def stars() -> pd.DataFrame:
        links = [(node, top) for node in list(parent) if (top := root(node)) != node]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        if len(parent) >= NODES_AT_ONCE:
            yield stars()
            parent.clear()
    yield stars()


def _contracted(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInPandas(_contract, "a long, b long"), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Every edge points from the larger node a to the smaller node b.
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b")))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has a single smaller neighbour and no larger one, or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), component being its smallest reachable node.

    Self-loops, repeated edges and either direction are allowed; rows with a
    null end are no edges. Nodes without an edge to another node don't appear.
    """
    ends = [end("a", "b").cast("long").alias(name) for end, name in ((F.greatest, "a"), (F.least, "b"))]
    stars = _contracted(materialize(edges.where("a <> b").select(*ends).distinct(), "edges"))
    while not _only_stars(stars):
        stars = _contracted(materialize(_small_star(_large_star(stars)).distinct(), "edges"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
