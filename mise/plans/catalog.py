"""Recipe catalog: popularity and the serving tables the search matcher reads.

Stored documents repeat a recipe once per listed sub-category, some are stored
twice and some were re-crawled with other counters.  Everything here is keyed by
the trimmed integer recipe id, and every per-recipe value is a partial aggregate
(min, max, set of sub-categories), so one shuffle on the recipe id builds all of
it and a recipe with very many copies is combined map-side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.counts import parse_likes, parse_views
from mise.functions.text import int_id
from mise.operators.ranking import top_k
from mise.session import output_dir
from mise.sources.store import checkpointed
from mise.sources.tables import read_table


def with_recipe_key(docs: DataFrame) -> DataFrame:
    """Rows whose recipe id is an integer after trimming, with that value as ``rid``."""
    return docs.withColumn("rid", int_id(F.col("recipe_id"))).where(F.col("rid").isNotNull())


def recipe_facts(docs: DataFrame) -> DataFrame:
    """One row per recipe: lowest name and image, best counters, total, sub-categories."""
    keyed = with_recipe_key(docs)
    return (
        keyed.groupBy(F.col("rid").alias("recipe_id"))
        .agg(
            F.min("recipe_name").alias("recipe_name"),
            F.max(parse_likes(F.col("like_stat"))).alias("likes"),
            F.max(parse_views(F.col("preview"))).alias("views"),
            F.min("img_url").alias("img_url"),
            F.array_sort(F.collect_set("subcategory_id")).alias("subcategories"),
        )
        .withColumn("total", F.coalesce("likes", F.lit(0)) + F.coalesce("views", F.lit(0)))
    )


def recipe_popularity(docs: DataFrame) -> DataFrame:
    """Parsed likes and views per recipe and ``total = likes + views`` (nulls as 0)."""
    return recipe_facts(docs).select("recipe_id", "likes", "views", "total")


def recipe_ingredient(docs: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Distinct (recipe, stored ingredient name) with the recipe's lowest name."""
    facts = facts if facts is not None else recipe_facts(docs)
    pairs = (
        with_recipe_key(docs)
        .select(F.col("rid").alias("recipe_id"), F.explode("ingredient").alias("i"))
        .select("recipe_id", F.col("i.name").alias("ingredient"))
        .where(F.col("ingredient").isNotNull() & (F.col("ingredient") != ""))
        .distinct()
    )
    return pairs.join(facts.select("recipe_id", "recipe_name"), "recipe_id").select(
        "recipe_id", "recipe_name", "ingredient")


def catalog_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The four serving tables built from stored documents."""
    facts = recipe_facts(docs)
    return {
        "recipe_ingredient": recipe_ingredient(docs, facts),
        "recipe_score": facts.select("recipe_id", "total"),
        "recipe_subcategory": with_recipe_key(docs)
        .select(F.col("rid").alias("recipe_id"), "subcategory_id").distinct(),
        "recipe_image": facts.select("recipe_id", "img_url"),
    }


def write_catalog(docs: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write the serving tables as Parquet folders under ``target`` (overwriting).

    Returns the tables as written (materialised in the checkpoint folder, so a
    later rewrite of ``target`` does not disturb them).
    """
    written = {}
    for name, df in catalog_tables(docs).items():
        table = checkpointed(df)
        table.write.mode("overwrite").parquet(f"{target}/{name}")
        written[name] = table
    return written


def top_popular(facts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` recipes with the highest total, ties by recipe id; ranks 1..n."""
    ranked = facts.orderBy(F.col("total").desc(), F.col("recipe_id").asc()).limit(n)
    return top_k(ranked.withColumn("_all", F.lit(0)), ["_all"],
                 [F.col("total").desc(), F.col("recipe_id").asc()], n).select(
        F.col("rank").cast("int"), "recipe_id", "total")


# Jobs ---------------------------------------------------------------------------

def recipe_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    return recipe_popularity(read_table(spark, root, "recipe_docs"))


def build_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the four serving tables and return the recipe-ingredient table as written."""
    docs = read_table(spark, root, "recipe_docs")
    return write_catalog(docs, output_dir(spark, root, "catalog"))["recipe_ingredient"]


def top_popular_recipes_job(spark: SparkSession, root: str) -> DataFrame:
    return top_popular(recipe_facts(read_table(spark, root, "recipe_docs")))
