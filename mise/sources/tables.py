"""Declared schemas of the service's raw tables and a Parquet loader.

Each table is stored as ``<root>/<name>.parquet``.  Reading with a declared schema
keeps the jobs independent of whatever a writer inferred, and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INGREDIENT_PAIR = T.StructType([T.StructField("name", S), T.StructField("amount", S)])

RECIPE_DOCS = _schema(
    ("recipe_id", S), ("category_name", S), ("subcategory_id", S), ("subcategory_name", S),
    ("recipe_name", S), ("description", S), ("author_id", S), ("author", S),
    ("servings", S), ("cooking_time", S), ("ingredient", T.ArrayType(INGREDIENT_PAIR)),
    ("cooking_steps", T.ArrayType(S)), ("like_stat", S), ("datetime", S), ("preview", S),
    ("url", S), ("img_url", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "crawl_pages": _schema(("page_id", L), ("site", S), ("url", S), ("kind", S),
                           ("fetched_at", TS), ("status", I), ("html", S)),
    "recipe_docs": RECIPE_DOCS,
    "chat_events": _schema(("event_id", L), ("user_id", S), ("kind", S), ("text", S),
                           ("postback", S), ("image_id", L), ("event_time", TS),
                           ("received_at", TS)),
    "rating_log": _schema(("user_id", S), ("recipe_id", S), ("rating", S),
                          ("date_time", S), ("log_day", S)),
    "profiles": _schema(("user_id", S), ("user_name", S), ("gender", S), ("age", S),
                        ("height", S), ("weight", S), ("exercise", S), ("job", S),
                        ("style", S), ("date", S), ("submitted_at", TS)),
    "detector_logs": _schema(("image_id", L), ("run_at", TS), ("output", S)),
    "recipe_groups": _schema(("recipe_id", L), ("recipe_name", S), ("theme", I)),
    "ingredient_codes": _schema(("ingredient", S), ("food_code", S)),
    "lexicon": _schema(("list_name", S), ("entry", S)),
    "food_nutrients": _schema(("food_code", S), ("nutrient", S), ("per_100g", T.DoubleType())),
    "unit_weights": _schema(("unit", S), ("grams", T.DoubleType())),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
