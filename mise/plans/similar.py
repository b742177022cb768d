"""Recipes with the most similar ingredients.

Similarity is the number of shared ingredients over the number of different ones in both.
Recipes are sorted several times, each time by their ingredients in another random order, so that
similar recipes often stand close together.  Each order is cut into blocks of neighbours;
within a block every recipe is compared with all others and keeps its best.  The work grows with
the number of recipes, also when one ingredient is in most of them.  Scores are exact; a better
recipe that shares no block is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.plans.bundles import recipe_sets

BEST = 5
ORDERS, BLOCK = 8, 1000
FOUND = "recipe_id long, neighbor_id long, similarity double"


def best_in_block(ids: np.ndarray, owners: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, ...]:
    """Recipe, neighbour and similarity of the best pairs of a block.  ``owners`` has the place in
    ``ids`` that each of ``items`` belongs to."""
    names, columns = np.unique(items, return_inverse=True)
    has = np.zeros((len(ids), len(names)), np.float32)
    has[owners, columns] = 1
    shared = (has @ has.T).astype(np.float64)
    sizes = np.diag(shared)
    score = shared / (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(score, 0)
    best = np.argpartition(-score, min(BEST, len(ids)) - 1, axis=1)[:, :BEST]
    score = np.take_along_axis(score, best, axis=1)
    row, place = np.nonzero(score)
    return ids[row], ids[best[row, place]], score[row, place]


def _compare(batches: Iterable[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("recipe_id").to_numpy()
        lists = batch.column("items")
        items, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        owners = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
        turns = np.flatnonzero(np.diff(batch.column("turn").to_numpy())) + 1
        for rows in np.split(np.arange(len(ids)), turns):
            for part in np.array_split(rows, -(-len(rows) // block)):
                a, b = np.searchsorted(owners, [part[0], part[-1] + 1])
                found = best_in_block(ids[part], owners[a:b] - part[0], items[a:b])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["recipe_id", "neighbor_id", "similarity"])


def similar_recipes(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Up to five neighbours of each recipe of ``sets`` (recipe_id, items), the most similar first."""
    turns = sets.where(F.size("items") > 0).select(
        "recipe_id", F.transform("items", lambda i: F.xxhash64(i)).alias("items"),
        F.explode(F.sequence(F.lit(1), F.lit(ORDERS))).alias("turn"))
    order = F.array_sort(F.transform("items", lambda i: F.xxhash64(i, F.col("turn"))))
    near = (turns.withColumn("order", order).repartitionByRange("turn", "order", "recipe_id")
            .sortWithinPartitions("turn", "order", "recipe_id").select("recipe_id", "items", "turn"))
    found = near.mapInArrow(lambda batches: _compare(batches, block), FOUND).distinct()
    best = Window.partitionBy("recipe_id").orderBy(F.desc("similarity"), "neighbor_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BEST)
            .select("recipe_id", "rank", "neighbor_id", "similarity"))


def similar_recipes_job(spark: SparkSession, root: str) -> DataFrame:
    """For every stored recipe, the five others with the most similar ingredients."""
    return similar_recipes(recipe_sets(spark, root).select(F.col("recipe_id").cast("long"), "items"))
