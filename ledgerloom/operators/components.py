"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import spread_join
from ledgerloom.sources.scratch import Scratch, stored


#: Nodes whose links are too many to meet in one task, at most.
HUBS = 1 << 14


def _attach(edges: DataFrame, small: bool, total: int) -> DataFrame:
    """Hang each node's neighbours (the larger ones, or the smaller and itself) under the least of them.

    ``edges`` holds each of ``total`` links once as (a, b) with a > b.  The least neighbour is
    aggregated before it is joined back, and the links of a hub do not move for the join.
    """
    both = edges if small else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("links"))
    joined = spread_join(both, least, ["a"], "links", 2 * total, HUBS)
    if small:
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    else:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The least neighbour itself keeps its link to a smaller node.
        hung = hung.unionByName(least.where("least < a").select("a", F.col("least").alias("b")))
    return hung.where("a > b").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Union-find over distributed links: (node, component), the component being its least node.

    Every node points to a smaller one of its component.  Rounds alternate between
    hanging larger neighbours and hanging smaller neighbours under the least one known,
    until all nodes point to their component's least node; that takes a number of rounds
    that grows with the logarithm of the longest chain.  Nodes without links, self-links
    and null ends give no row; repeated links do no harm.  Each round is stored in
    the shared folder.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    with Scratch(links.sparkSession) as scratch:
        edges = scratch.stored(edges, "links")
        state, seen = None, (edges.count(), None)
        while seen != state:
            state = seen
            edges = scratch.stored(_attach(scratch.stored(_attach(edges, False, state[0]), "links"), True, state[0]), "links")
            seen = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        edges = stored(edges, "components")
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
