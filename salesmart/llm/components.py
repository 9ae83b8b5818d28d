"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lineage import stored

#: Edges that one task takes in a round (some 10 MB). A round over fewer edges is a single task without a shuffle.
EDGES_A_TASK = 100_000


def _hook(edges: DataFrame, tasks: int) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it, in both directions of the edges.

    A node's larger neighbours move to its smallest neighbour, then the node and its
    smaller neighbours do: each step keeps the components and shortens the paths.
    """
    around = edges.union(edges.select("b", "a")).toDF("node", "near").coalesce(tasks)
    least = around.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
    large = around.join(least, "node").filter("near > node").select(F.col("near").alias("a"), F.col("m").alias("b"))
    down = large.filter("a != b").distinct()
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
    return low.select("a", F.col("m").alias("b")).union(moved).coalesce(tasks).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """Label nodes of the undirected edges (a, b): rows (node, component), the smallest node reachable.

    Repeats until no edge changes. Every round is stored, so that a lost executor
    costs no earlier round and Spark knows its size; no edge reaches the driver. Edges get fewer from round to round,
    and so do the tasks that they are dealt to.
    """
    state = None
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            break
        state = after
        edges = stored(_hook(edges, 1 + after[0] // EDGES_A_TASK))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
