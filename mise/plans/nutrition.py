"""Nutrient totals per recipe and nutrient-profile groups.

An ingredient counts by its weight, quantity times grams of the unit, and by the
nutrient values of its food code.  Quantities come from ``quantities.split_amounts``; an
ingredient name listed under several food codes uses its lowest code.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.plans.corpora import canonical_recipes
from mise.plans.quantities import ingredient_amounts, split_amounts
from mise.sources.store import checkpointed
from mise.sources.tables import read_table

GROUPS, SEED = 5, 1


def recipe_nutrition(quantities: DataFrame, codes: DataFrame, nutrients: DataFrame,
                     unit_grams: DataFrame) -> DataFrame:
    """(recipe_id, nutrient, amount, counted, ingredients) per recipe and nutrient.

    ``amount`` sums weight x value per 100 g / 100 over the ingredients whose weight and value
    are known.  ``counted`` is their number and ``ingredients`` that of the whole list, so
    a reader can tell a complete total from a partial one.  A recipe without any known
    value has no row.  Repeated nutrient rows count once.
    """
    code = (codes.where(F.col("food_code").isNotNull()).groupBy(F.col("ingredient").alias("name"))
            .agg(F.min("food_code").alias("food_code")))
    values = (nutrients.where(F.col("per_100g").isNotNull())
              .groupBy("food_code", "nutrient").agg(F.max("per_100g").alias("per_100g")))
    listed = quantities.groupBy("recipe_id").agg(F.count("*").alias("ingredients"))
    weights = (quantities.join(unit_grams, "unit").join(code, "name")
               .select("recipe_id", "food_code", (F.col("quantity") * F.col("grams")).alias("g"))
               .where(F.col("g").isNotNull()))
    totals = (weights.join(values, "food_code").groupBy("recipe_id", "nutrient")
              .agg(F.sum(F.col("g") * F.col("per_100g") / 100).alias("amount"),
                   F.count("*").alias("counted")))
    return totals.join(listed, "recipe_id").select("recipe_id", "nutrient", "amount", "counted",
                                                   "ingredients")


def nutrition_groups(nutrition: DataFrame, k: int = GROUPS, seed: int = SEED) -> DataFrame:
    """(recipe_id, group): K-means over standardised nutrient vectors (0 when absent)."""
    names = nutrition.agg(F.array_sort(F.collect_set("nutrient"))).scalar()
    amounts = nutrition.groupBy("recipe_id").agg(
        F.map_from_entries(F.collect_list(F.struct("nutrient", "amount"))).alias("amounts"))
    wide = checkpointed(amounts.withColumn("names", names).select("recipe_id", F.transform(
        "names", lambda n: F.coalesce(F.col("amounts")[n], F.lit(0.0))).alias("profile"))
        .orderBy("recipe_id")).select("recipe_id", array_to_vector("profile").alias("raw"))
    pipeline = Pipeline(stages=[
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="group"),
    ])
    return pipeline.fit(wide).transform(wide).select("recipe_id", F.col("group").cast("int"))


# Jobs ---------------------------------------------------------------------------

def recipe_nutrition_job(spark: SparkSession, root: str) -> DataFrame:
    recipes = canonical_recipes(read_table(spark, root, "recipe_docs"))
    return recipe_nutrition(split_amounts(ingredient_amounts(recipes)),
                            read_table(spark, root, "ingredient_codes"),
                            read_table(spark, root, "food_nutrients"),
                            read_table(spark, root, "unit_weights"))


def nutrition_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Five groups of recipes with alike nutrient totals."""
    return nutrition_groups(checkpointed(recipe_nutrition_job(spark, root)))
