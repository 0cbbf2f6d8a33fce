"""Connected components of large graphs with DataFrame joins.

Uses the alternating large-star / small-star rounds of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014), which converge in O(log^2 n) rounds. Each round is a
few aggregations and joins over the edge table; the edge table is
checkpointed to the shared checkpoint folder every round so lineage stays
short and a lost executor recomputes at most one round. At convergence every
component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
            .where(F.col("lo") != F.col("hi")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
            .unionByName(edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every neighbour v > u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    smallest = (both.groupBy("u").agg(F.min("v").alias("mv"))
                .select("u", F.least("u", "mv").alias("m")))
    out = both.where(F.col("v") > F.col("u")).join(smallest, "u").select("v", "m")
    return _canonical(out, "v", "m")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    both = _both_ways(edges)
    lower = both.where(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    out = (lower.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
           .unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return _canonical(out, "a", "b")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` holds one column ``node``; ``edges`` holds ``src``/``dst``
    pairs of node values (any orderable type, direction ignored). Returns
    (node, component).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    current = _canonical(edges, src, dst).checkpoint(eager=True)
    unchanged = False
    while not unchanged:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        # Both tables are distinct edge sets, so they are equal exactly when
        # the symmetric difference is empty; one small job checks that.
        unchanged = (nxt.exceptAll(current).unionByName(current.exceptAll(nxt))
                     .limit(1).count() == 0)
        current = nxt
    labels = current.select(F.col("hi").alias(node), F.col("lo").alias("component"))
    all_nodes = nodes.select(node).distinct()
    return (all_nodes.join(labels, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
