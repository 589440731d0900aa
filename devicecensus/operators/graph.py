"""Connected components of an undirected graph held as an edge DataFrame.

The graph is contracted round by round.  In each round every vertex picks,
among itself and its neighbours, the vertex with the smallest hash, and is
merged into it.  The hash is salted anew each round, so no naming of the
vertices can make a long chain slow: a round removes a constant share of the
remaining vertices on average, and the number of rounds grows with the log of
the graph's size.  Rounds work on what is left only; the labels are put
together backwards at the end.  Each round's tables are written to the
session's checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicecensus.session import written


def _priority(vertex: Column, salt: int) -> Column:
    return F.struct(F.xxhash64(vertex, F.lit(salt)).alias("h"), vertex.alias("v"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; component = smallest vertex.

    Self-loops may be used to add isolated vertices.  Rows with a NULL end
    are left out.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna().distinct()
    pairs = written(pairs, "component-edges")
    live = pairs.filter(F.col("a") != F.col("b"))
    merges: list[DataFrame] = []
    while not live.isEmpty():
        salt = len(merges)
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = both.groupBy("a").agg(F.min(_priority(F.col("b"), salt)).alias("near"))
        merge = written(chosen.select(F.col("a").alias("vertex"), F.least(
            F.col("near"), _priority(F.col("a"), salt))["v"].alias("into")), "component-merges")
        merges.append(merge)
        left = merge.select(F.col("vertex").alias("a"), F.col("into").alias("ia"))
        right = merge.select(F.col("vertex").alias("b"), F.col("into").alias("ib"))
        live = written(live.join(left, "a").join(right, "b").filter(F.col("ia") != F.col("ib")).select(
            F.least("ia", "ib").alias("a"), F.greatest("ia", "ib").alias("b")).distinct(), "component-edges")

    loops = pairs.filter(F.col("a") == F.col("b")).select(F.col("a").alias("vertex"))
    if not merges:
        return loops.select("vertex", F.col("vertex").alias("component"))
    root = merges[-1]
    for merge in reversed(merges[:-1]):
        onward = root.select(F.col("vertex").alias("into"), F.col("into").alias("_root"))
        root = merge.join(onward, "into", "left").select("vertex", F.coalesce("_root", "into").alias("into"))
    root = written(root, "component-roots")
    names = root.groupBy("into").agg(F.min("vertex").alias("component"))
    linked = root.join(names, "into").select("vertex", "component")
    alone = loops.join(root.select("vertex"), "vertex", "left_anti")
    return linked.unionByName(alone.select("vertex", F.col("vertex").alias("component")))
