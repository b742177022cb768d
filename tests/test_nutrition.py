"""Nutrient totals and groups on made-up nutrient values (the values are made up
for the test, not real food data)."""

from __future__ import annotations

import math

from mise.plans.nutrition import nutrition_groups, recipe_nutrition
from mise.plans.quantities import split_amounts


def test_totals_and_groups(spark):
    items = spark.createDataFrame(
        [(1, "番茄", "200g"), (1, "蛋", "2顆"), (2, "番茄", "100g"), (2, "鹽", "少許"), (3, "蛋", "半顆")],
        "recipe_id long, name string, amount string")
    quantities = split_amounts(items)
    codes = spark.createDataFrame([("番茄", "F1"), ("蛋", "F2"), ("蛋", "F9"), ("鹽", None)],
                                  "ingredient string, food_code string")
    nutrients = spark.createDataFrame([("F1", "kcal", 20.0), ("F2", "kcal", 150.0), ("F2", "protein", 12.0)],
                                      "food_code string, nutrient string, per_100g double")
    units = spark.createDataFrame([("g", 1.0), ("顆", 50.0)], "unit string, grams double")
    got = {(r.recipe_id, r.nutrient): r.amount
           for r in recipe_nutrition(quantities, codes, nutrients, units).collect()}
    want = {(1, "kcal"): 40 + 150, (1, "protein"): 12, (2, "kcal"): 20,
            (3, "kcal"): 37.5, (3, "protein"): 3}
    assert set(got) == set(want) and all(math.isclose(got[k], v) for k, v in want.items())
    rows = [(i, "kcal", float(100 * (i % 5) + i % 3)) for i in range(50)]
    groups = nutrition_groups(spark.createDataFrame(rows, "recipe_id long, nutrient string, amount double"))
    by_id = {r.recipe_id: r.group for r in groups.collect()}
    assert len(by_id) == 50 and len(set(by_id.values())) == 5
    assert all(by_id[i] == by_id[i % 5] for i in range(15) if i % 3 == 0)
