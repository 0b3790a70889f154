"""Connected components of an edge table, as DataFrame joins.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) until every edge points from a node
to the least node of its component.  Each round is two aggregates and two
joins; the edge set is checkpointed after each round so the plan does not grow
with the number of rounds and a lost executor does not replay earlier rounds.
The number of rounds is logarithmic in the component size, not linear in its
diameter as plain label propagation would be.

Edges are stored once per pair as ``(u, v)`` with ``u > v``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.session import materialize


def _normalize(df: DataFrame, a: str, b: str) -> DataFrame:
    return (df.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _normalize(out, "a", "b")


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    to_min = e.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    self_to_min = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalize(to_min.unionByName(self_to_min), "a", "b")


def _is_star_forest(e: DataFrame) -> bool:
    several_parents = e.groupBy("u").count().filter(F.col("count") > 1).limit(1).count()
    if several_parents:
        return False
    parent_has_parent = e.select("v").join(e.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count()
    return parent_has_parent == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of an edge; component = least node id."""
    e = materialize(_normalize(edges, src, dst))
    while not _is_star_forest(e):
        e = materialize(_small_star(_large_star(e)))
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    leaves = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(roots)
