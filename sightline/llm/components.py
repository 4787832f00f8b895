"""Connected components of a large undirected graph.

Alternating star contraction: each round first links every node's larger
neighbours to its smallest neighbour, then links its smaller neighbours and
itself to the smallest of them.  The graph shrinks towards one star per
component, whose centre is the smallest node, in a number of rounds that grows
with the logarithm of the longest chain.  Minimums are partial aggregations, stored
before they are joined to the links: a small table of them is broadcast, and a large
one leaves a plain join, in which adaptive execution can split a node with very many
links over several tasks.  Every round is checkpointed in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import materialize
from sightline.operators.sizes import fits_broadcast


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` may repeat a pair, in either direction, or link a node to itself
    (ignored).  Links with a NULL end are ignored.  Nodes without a link to
    another node do not appear in the result.
    """
    a, b = F.col(left), F.col(right)
    stars = materialize(links.where(a != b)
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("centre"))
                        .distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)).alias("n"),
                          F.sum(F.xxhash64("node", "centre").cast("decimal(38,0)")).alias("s")).first()
        if state["n"] == 0 or state == seen:
            return stars.select("node", F.col("centre").alias("component")).union(
                stars.select(F.col("centre").alias("node"), "centre").distinct())
        seen = state
        stars = materialize(_small_star(_large_star(stars)))


def _with_smallest(links: DataFrame, node: str, other: str) -> DataFrame:
    """``links`` with ``m``, the smallest ``other`` of each node."""
    smallest = materialize(links.groupBy(node).agg(F.min(other).alias("m")))
    return links.join(F.broadcast(smallest) if fits_broadcast(smallest) else smallest, node)


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select(F.col("node").alias("u"), F.col("centre").alias("v")).union(
        stars.select(F.col("centre").alias("u"), F.col("node").alias("v")))
    return (_with_smallest(both, "u", "v").where(F.col("v") > F.col("u"))
                .select(F.col("v").alias("node"), F.least("m", "u").alias("centre")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    # The smallest neighbour comes along with every link, and its own link leads to itself.
    return (_with_smallest(stars, "node", "centre")
            .select(F.when(F.col("centre") > F.col("m"), F.col("centre")).otherwise(F.col("node")).alias("node"),
                    F.col("m").alias("centre")).distinct())
