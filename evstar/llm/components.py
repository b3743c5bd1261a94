"""Connected components of a graph too large for one machine.

Alternates two steps on the edge list: every node links its larger
neighbours, then its smaller ones, to the smallest node it knows.  The graph
keeps its components while it collapses into stars around their smallest
nodes, in a number of rounds that grows with the logarithm of the longest
chain.  Each round is one ``min`` per node and one join, and its edges are
checkpointed, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evstar.session import ensure_checkpoint_dir


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (a, b), a > b, after linking each node's larger (or smaller) neighbours to its smallest."""
    out = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = out.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = out.join(least, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that an edge (a, b) names; root is the smallest node of its component.

    Edges may come in any direction and repeat; loops and null ends are
    ignored.  The nodes' type is any that can be compared.  No edges give no rows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = None
    while True:
        edges = _towards_smallest(_towards_smallest(edges, larger=True), larger=False).checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
