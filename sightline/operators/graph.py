"""Iterative graph operators: connected components and pointer chasing.

Both run as a short loop of DataFrame joins and aggregations on the driver
side of Spark, never collecting the graph.  Each round's result is
checkpointed to the shared checkpoint folder, which cuts the lineage so a lost
executor recomputes one round, not all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(pairs: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Components of nodes that share a link value (for example locations sharing a camera).

    ``pairs`` holds distinct (link, node) rows.  Every node starts with its own
    id as label; each round, a link takes the smallest label of its nodes and
    every node the smallest label of its links.  Labels only decrease, and the
    loop stops in the first round where none changes, so each component ends
    labelled with its smallest node id.  Both minimums are partial
    aggregations, so a link shared by very many nodes is reduced map-side.

    Returns ``node``, ``component_oid`` and ``component_size``.
    """
    edges = _cut(pairs.select(F.col(link_col).alias("link"), F.col(node_col).alias("node")))
    labels = _cut(edges.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        link_label = (edges.join(labels, "node")
                           .groupBy("link").agg(F.min("label").alias("link_label")))
        proposed = (edges.join(link_label, "link")
                         .groupBy("node").agg(F.min("link_label").alias("proposed")))
        updated = _cut(labels.join(proposed, "node", "left")
                             .select("node", F.least("label", F.coalesce("proposed", "label"))
                                     .alias("label"), F.col("label").alias("__old")))
        changed = updated.where(F.col("label") != F.col("__old")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
                  .select("node", F.col("label").alias("component_oid"), "component_size"))


def follow_pointers(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Where each chain of ``src -> dst`` pointers ends, with cycle detection.

    Every source has one pointer.  A node that is no source is an end.  The
    walk from each source ends at an end node (``in_cycle`` false), or enters
    a cycle (``in_cycle`` true), in which case the result is the smallest id
    on that cycle.  A NULL target ends the walk at NULL.

    Pointer doubling: after round k each node knows the node 2**k steps ahead
    and the smallest id among those steps.  ``ceil(log2(n)) + 1`` rounds, for
    n sources, reach past every tail into the end or the cycle, and the
    smallest id over at least n steps from a cycle node is its cycle's
    minimum.  Ends point to themselves.

    Returns ``src``, ``survivor`` and ``in_cycle``.
    """
    spark = edges.sparkSession
    e = edges.select(F.col(src_col).alias("node"), F.col(dst_col).alias("target"))
    ends = (e.select(F.col("target").alias("node")).where(F.col("node").isNotNull())
             .join(e.select("node"), "node", "left_anti").distinct()
             .select("node", F.col("node").alias("ahead"), F.col("node").alias("low"),
                     F.lit(True).alias("is_end")))
    sources = e.select("node", F.col("target").alias("ahead"),
                       F.least("node", "target").alias("low"), F.lit(False).alias("is_end"))
    state = _cut(sources.unionByName(ends))
    n = max(edges.count(), 1)
    rounds = math.ceil(math.log2(n + 1)) + 1
    for _ in range(rounds):
        nxt = state.select(F.col("node").alias("ahead"), F.col("ahead").alias("ahead2"),
                           F.col("low").alias("low2"))
        state = _cut(state.join(nxt, "ahead", "left")
                          .select("node",
                                  F.when(F.col("ahead").isNull(), F.lit(None))
                                   .otherwise(F.col("ahead2")).alias("ahead"),
                                  F.least("low", F.coalesce("low2", "low")).alias("low"),
                                  "is_end"))
    # After the rounds, "ahead" is an end node or a node on a cycle.
    landing = state.select(F.col("node").alias("ahead"), F.col("is_end").alias("at_end"),
                           F.col("low").alias("cycle_low"))
    result = (state.where(~F.col("is_end"))
                   .join(landing, "ahead", "left")
                   .select(F.col("node").alias("src"),
                           F.when(F.col("ahead").isNull(), F.lit(None).cast("long"))
                            .when(F.col("at_end"), F.col("ahead"))
                            .otherwise(F.col("cycle_low")).alias("survivor"),
                           (F.col("ahead").isNotNull() & ~F.coalesce(F.col("at_end"), F.lit(False)))
                           .alias("in_cycle")))
    del spark
    return result
