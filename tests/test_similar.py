"""Similar recipes against a comparison of all pairs."""

from __future__ import annotations

import random
from mise.plans.similar import similar_recipes, similar_recipes_job


def _best(sets: dict[int, frozenset], recipe: int) -> list[float]:
    mine = sets[recipe]
    scores = (len(mine & s) / len(mine | s) for k, s in sets.items() if k != recipe and mine & s)
    return sorted(scores, reverse=True)[:5]


def _check(rows: list, sets: dict[int, frozenset], share: float) -> None:
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.recipe_id, r.rank)):
        found.setdefault(r.recipe_id, []).append(r)
        a, b = sets[r.recipe_id], sets[r.neighbor_id]
        assert r.similarity == len(a & b) / len(a | b) > 0
    for recipe, own in found.items():
        assert [r.rank for r in own] == list(range(1, len(own) + 1))
        assert [r.similarity for r in own] == sorted((r.similarity for r in own), reverse=True)
        assert len({r.neighbor_id for r in own} - {recipe}) == len(own)
    assert sum(r.similarity for r in rows) >= share * sum(sum(_best(sets, k)) for k in sets)


def test_small_blocks_and_a_very_common_ingredient(spark):
    """Made-up variations of 100 recipes, most with salt, some alike, one like no other."""
    rng = random.Random(2)
    sets = {}
    for k in range(100):
        base = rng.sample(range(500), 10)
        for n in range(8):
            sets[k * 8 + n] = frozenset([f"item{i}" for i in base[n // 4:]] + ["salt"] * (k % 4 > 0))
    sets |= {9000: frozenset(["alone"]), 9001: frozenset()}
    table = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "recipe_id long, items array<string>")
    _check(similar_recipes(table, block=50).collect(), sets, 0.95)
    assert similar_recipes(table.limit(0)).count() == 0
