"""Connected components of an edge table, by alternating star contractions.

Each step is a grouped minimum and a join, so no node's neighbours are ever gathered in
one place.  The steps end when the edges no longer change; every node then points at the
smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.sources.store import checkpointed


def _centre(edges: DataFrame) -> DataFrame:
    """(node, least): the smallest id among each node and its neighbours in ``edges``."""
    return edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours with its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return (both.join(_centre(both), "node").where("near > node")
            .select(F.col("near").alias("node"), F.col("least").alias("near")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours with the smallest of them."""
    least = _centre(edges)
    return (edges.join(least, "node").where("near <> least")
            .select(F.col("near").alias("node"), F.col("least").alias("near"))
            .unionByName(least.select("node", F.col("least").alias("near"))))


def components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of ``pairs`` (two id columns) that is not itself
    the smallest of its component."""
    a, b = (F.col(c) for c in pairs.columns)
    edges = checkpointed(pairs.where(a != b).select(F.greatest(a, b).alias("node"),
                                                    F.least(a, b).alias("near")).distinct())
    state = None
    while True:
        edges = checkpointed(_small_star(_large_star(edges)).where("node <> near").distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if now == state:
            return edges.select("node", F.col("near").alias("component"))
        state = now
