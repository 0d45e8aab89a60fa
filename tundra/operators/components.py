"""Connected components of an edge list, by alternating large-star and small-star steps.

The edges are rewired until every node points straight at the smallest node of
its component. A large-star step links each node's larger neighbours to the
smallest node next to it, a small-star step does the same for the smaller
neighbours and the node itself. Both keep components as they are, and together
they need a number of rounds that grows with the logarithm of the longest chain,
however its nodes are numbered. The smallest neighbour is a grouped ``min``,
combined map-side, and no step has more edges than the one before.

Each round's edges are written to the shared folder by one job. So the plan of
a round never contains the rounds before it, and a lost executor never sends
the work back to the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tundra import workspace


def large_star(edges: DataFrame) -> DataFrame:
    """(src, dst) with src > dst: each node's larger neighbours linked to its smallest neighbour or itself."""
    both = edges.union(edges.select("dst", "src"))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.join(lowest, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """(src, dst) with src > dst: each node and its smaller neighbours linked to the smallest of them."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    others = edges.join(lowest, "src").where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return others.union(lowest).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``nodes``; ``edges`` has columns ``src`` and ``dst`` (either direction).

    The component is the smallest id in the node's component.
    """
    links = edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = workspace.materialize(links.distinct(), "component-edges")
    mark = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
    before = mark(links)
    while before[0]:
        links = workspace.materialize(small_star(large_star(links)), "component-edges")
        now = mark(links)
        if now == before:
            break
        before = now
    return (
        nodes.select("id")
        .distinct()
        .join(links.select(F.col("src").alias("id"), "dst"), "id", "left")
        .select("id", F.coalesce("dst", "id").alias("component"))
    )
