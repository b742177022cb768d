"""Small tables built by the tests.  Recipe texts, user ids, chat texts and pages
in these fixtures are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mise.sources.tables import SCHEMAS


def recipe_docs(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """recipe_docs rows; unspecified fields get harmless defaults."""
    base = {"category_name": "c", "subcategory_id": "1", "subcategory_name": "s",
            "recipe_name": "r", "description": "d", "author_id": "a", "author": "a",
            "servings": "1", "cooking_time": "1", "ingredient": [], "cooking_steps": [],
            "like_stat": "0", "datetime": "2024-01-01", "preview": "0", "url": "u", "img_url": "i"}
    full = [{**base, **r} for r in rows]
    names = SCHEMAS["recipe_docs"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full],
                                 SCHEMAS["recipe_docs"])


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])
