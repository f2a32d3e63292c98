"""Connected components of an edge list that may hold very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import stored


def _jump(hook: DataFrame) -> DataFrame:
    """Let every node follow the hook of the node it hooks to."""
    beyond = hook.select(F.col("node").alias("next"), F.col("next").alias("_beyond"))
    return hook.join(beyond, "next", "left").select("node", F.coalesce("_beyond", "next").alias("next"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each node: columns ``node`` and ``root`` from an edge list ``a``, ``b``.

    Every round hooks each node to the first of itself and its neighbours and contracts the edge
    list to the hooked nodes. The first round orders nodes by id, later ones by a fresh hash, so
    stars and long chains both shrink by a factor each round and no group is gathered in one task.
    Nodes that only have self-loops, and rows with a null end, are left out.
    """
    left = stored(edges.where("a <> b").select("a", "b"))
    hooks = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        order = (lambda c: F.xxhash64(c, F.lit(len(hooks)))) if hooks else F.col
        first = F.min(F.struct(order("b").alias("rank"), F.col("b").alias("id"))).alias("first")
        own = F.struct(order("node").alias("rank"), F.col("node").alias("id"))
        hook = both.groupBy(F.col("a").alias("node")).agg(first).select("node", F.least(own, "first")["id"].alias("next"))
        hook = stored(_jump(stored(hook)))
        hooks.append(hook)
        left = stored(
            left.join(hook.select(F.col("node").alias("a"), F.col("next").alias("_a")), "a")
            .join(hook.select(F.col("node").alias("b"), F.col("next").alias("_b")), "b")
            .where("_a <> _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .distinct()
        )
    if not hooks:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    ends = hooks[0].withColumnRenamed("next", "end")
    for hook in hooks[1:]:
        ends = ends.join(hook.select(F.col("node").alias("end"), "next"), "end", "left").select("node", F.coalesce("next", "end").alias("end"))
    ends = stored(ends)
    smallest = ends.groupBy("end").agg(F.min(F.least("node", "end")).alias("root"))
    return ends.join(smallest, "end").select("node", "root")
