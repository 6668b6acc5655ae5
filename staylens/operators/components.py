"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node with an edge to the smallest node of its component: columns ``node``, ``root``.

    ``edges`` has long columns ``a`` and ``b``.  Alternates two steps until nothing changes: hang each node's
    larger neighbours below its smallest neighbour, then hang its smaller neighbours there as well.  The edge
    table never grows, neighbour lists are never gathered, and the number of rounds is logarithmic.
    """
    edges = materialize(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b").distinct())
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, F.col("b") > F.col("a"))
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = materialize(_hang(down, F.lit(True)).unionAll(_smallest(down)).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def _smallest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with the smaller of itself and its smallest neighbour, if that differs."""
    return edges.groupBy("a").agg(F.min("b").alias("b")).filter("b < a")


def _hang(edges: DataFrame, which) -> DataFrame:
    """Edges from the chosen neighbours of each node to the smallest of the node and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.filter(which).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
