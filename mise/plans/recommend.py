"""Collaborative-filtering recommendations from the rating history.

Nightly: the previous day's log joins the history (appended once per file day),
the newest rating per user and recipe is kept, users get a dense integer index,
and explicit-feedback ALS is trained on all of it.  The model and the user index
are saved (overwriting) so that scoring jobs can load them.  Recipe ids are
validated to 32-bit integers when the logs are parsed, so they serve as item ids
directly.

The best recipes of a user are found among all.  A score is at most the product of the lengths of
the user's and the recipe's factors.  So a first look at the recipes with the longest factors
gives each user five scores to beat, and recipes too short to beat them are passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.operators.block_pairs import block_pairs
from mise.operators.ranking import top_k
from mise.plans.chat import distinct_events
from mise.plans.ratings import RATING_COLUMNS, latest, previous_day, read_rating_logs, user_index
from mise.session import state_dir
from mise.sources.store import checkpointed, folder_exists, table_exists
from mise.sources.tables import read_table, table_path

RANK, ITERATIONS, REG, SEED = 10, 20, 0.1, 42
K = 5
# Rows of a block, users scored at once, and recipes of the first look.
BLOCK, USERS_AT_ONCE, FIRST_LOOK = 65536, 256, 4096
HISTORY = "user_id string, recipe_id int, rating int, rated_at timestamp, log_day date"


# Blocks that users and recipes are divided into for training, MLlib's own default.  The
# model depends on it, so it is one setting for every input and cluster.
BLOCKS = 10


def als(blocks: int = BLOCKS, seed: int = SEED) -> ALS:
    return ALS(rank=RANK, maxIter=ITERATIONS, regParam=REG, seed=seed,
               userCol="user_index", itemCol="recipe_id", ratingCol="rating",
               coldStartStrategy="drop", implicitPrefs=False,
               numUserBlocks=blocks, numItemBlocks=blocks)


def append_days(spark: SparkSession, history_path: str, parsed: DataFrame) -> None:
    """Add the log days that the history lacks or holds with another number of rows.

    Only these days' partitions are written; all others stay as they are."""
    days = parsed.groupBy("log_day").agg(F.count("*").alias("n"))
    if folder_exists(spark, history_path):
        held = spark.read.schema(HISTORY).parquet(history_path).groupBy("log_day").agg(F.count("*").alias("n"))
        days = days.join(held, ["log_day", "n"], "left_anti")
    days = checkpointed(days.select("log_day"))
    if days.isEmpty():
        return
    (parsed.join(days, "log_day", "left_semi").select(*RATING_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("log_day").parquet(history_path))


def fit(ratings_latest: DataFrame, index: DataFrame, blocks: int = BLOCKS) -> tuple[ALSModel, DataFrame]:
    """ALS fitted on the latest ratings, and the rows it was fitted on."""
    data = checkpointed(ratings_latest.join(index, "user_id").select(
        "user_id", "user_index", "recipe_id", F.col("rating").cast("float").alias("rating")))
    return als(blocks).fit(data), data


def train(ratings_latest: DataFrame, index: DataFrame, model_path: str, index_path: str):
    """Fit ALS on the latest ratings; save model and user index (overwriting)."""
    model, data = fit(ratings_latest, index)
    model.write().overwrite().save(model_path)
    index.write.mode("overwrite").parquet(index_path)
    return model, data


def settle_ties(recs: DataFrame, model: ALSModel, k: int = K) -> DataFrame:
    """``recs`` with each recipe's equals added: the k lowest ids with the same factors.

    Recipes with equal factors have equal scores for everyone, and of such ties the model
    returns any.  With the lowest ids at hand, ``top_k_sorted`` can choose them.
    """
    factors = model.itemFactors.select(F.col("id").alias("recipe_id"), "features")
    lowest = (top_k(factors, ["features"], [F.col("recipe_id").asc()], k)
              .groupBy("features").agg(F.collect_list("recipe_id").alias("equals")))
    return (recs.select("user_index", F.explode("recommendations").alias("r"))
            .select("user_index", "r.recipe_id", "r.rating")
            .join(factors.join(lowest, "features").select("recipe_id", "equals"), "recipe_id")
            .select("user_index", "rating", F.explode("equals").alias("recipe_id"))
            .groupBy("user_index").agg(F.collect_set(F.struct("recipe_id", "rating"))
                                       .alias("recommendations")))


def top_k_sorted(recs: DataFrame, k: int = K) -> DataFrame:
    """Explode ``recommendations`` into ranks 1..k by score desc, then recipe id."""
    ordered = F.slice(F.array_sort(F.transform("recommendations", lambda r: F.struct(
        F.negative(r["rating"]).alias("neg"), r["recipe_id"].alias("rid"),
        r["rating"].alias("score")))), 1, k)
    return (recs.select("user_index", F.posexplode(ordered).alias("pos", "r"))
            .select("user_index", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r.rid").cast("int").alias("recipe_id"),
                    F.col("r.score").cast("float").alias("score")))


def best_recipes(users: DataFrame, recipes: DataFrame, k: int = K, block: int = BLOCK) -> DataFrame:
    """(user, rank, recipe_id, score): the k recipes with the highest products of factors.

    ``users`` has a key column of any name and ``features``, ``recipes`` has ``recipe_id`` and
    ``features``.  Ties go to the lower recipe id.
    """
    key, kind = users.columns[0], users.schema[0].dataType.simpleString()
    recipes = checkpointed(recipes.select("recipe_id", "features", F.sqrt(F.aggregate(
        "features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))).alias("length")))
    longest = recipes.orderBy(F.desc("length"), F.asc("recipe_id")).limit(FIRST_LOOK).toPandas()
    first = np.array(longest["features"].to_list(), np.float32).reshape(len(longest), -1)
    reach = float(longest["length"].max()) if len(longest) else 0.0

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Adds ``floor``, which the k best scores reach, and the ``length`` that a recipe needs for it."""
        for batch in batches:
            for start in range(0, len(batch), USERS_AT_ONCE):
                some = batch.iloc[start:start + USERS_AT_ONCE]
                own = np.array(some["features"].to_list(), np.float32)
                length = np.linalg.norm(own, axis=1).astype(float)
                floor = np.full(len(some), -np.inf)
                if len(first) >= k:
                    # The margin covers the rounding of single precision.
                    floor = np.partition(own @ first.T, len(first) - k, axis=1)[:, len(first) - k] - 1e-5 * length * reach
                needed = np.divide(floor, length, out=np.zeros(len(some)), where=(floor > 0) & (length > 0))
                yield some.assign(floor=floor, length=needed * (1 - 1e-6))

    def score(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        asked, known = asked.sort_values("length"), known.sort_values("length", ascending=False)
        a, b = (np.array(side["features"].to_list()) for side in (asked, known))
        rough_a, rough_b = a.astype(np.float32), b.astype(np.float32)
        floor, ids = asked["floor"].to_numpy(np.float32), known["recipe_id"].to_numpy()
        long_enough = np.searchsorted(-known["length"].to_numpy(), -asked["length"].to_numpy(), "right")
        found = []
        for start in range(0, len(a), USERS_AT_ONCE):
            some = slice(start, start + USERS_AT_ONCE)
            rough = rough_a[some] @ rough_b[:long_enough[start]].T
            row, col = np.divmod(np.flatnonzero(rough >= floor[some, None]), max(1, rough.shape[1]))
            row += start
            # Added up factor by factor, equal factors give equal scores in every block.
            exact = sum(a[row, place] * b[col, place] for place in range(a.shape[1])).astype(np.float32)
            order = np.lexsort((ids[col], -exact, row))
            row, col, exact = row[order], col[order], exact[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append(pd.DataFrame({key: asked[key].to_numpy()[row[best]], "recipe_id": ids[col[best]], "score": exact[best]}))
        return pd.concat(found)

    kinds = {f.name: f.dataType.simpleString() for f in users.schema}
    looked = checkpointed(users.mapInPandas(look, f"{key} {kind}, features {kinds['features']}, floor double, length double"))
    found = block_pairs(looked, recipes, (key, "recipe_id"), (block, block), score, f"{key} {kind}, recipe_id int, score float")
    return top_k(found, [key], [F.desc("score"), F.asc("recipe_id")], k).select(
        key, F.col("rank").cast("int").alias("rank"), "recipe_id", "score")


def recommend(model: ALSModel, users: DataFrame) -> DataFrame:
    """``best_recipes`` of the model for ``users`` (user_index, ...), with the users' other columns."""
    factors = model.userFactors.select(F.col("id").alias("user_index"), "features")
    asked = factors.join(users.select("user_index"), "user_index", "left_semi")
    return best_recipes(asked, model.itemFactors.select(F.col("id").alias("recipe_id"), "features")).join(users, "user_index")


def _paths(spark: SparkSession, root: str) -> dict[str, str]:
    base = state_dir(spark, table_path(root, "rating_log"), "recommender")
    return {"history": f"{base}/history", "model": f"{base}/model", "index": f"{base}/user_index"}


def retrain(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Ingest the previous day's log (or, without ``as_of``, every log day), keep the
    latest ratings, retrain on all history, save model and index; return predictions."""
    paths = _paths(spark, root)
    parsed = read_rating_logs(spark, root, quarantine=False)
    append_days(spark, paths["history"], previous_day(parsed, as_of) if as_of else parsed)
    history = spark.read.schema(HISTORY).parquet(paths["history"])
    lat = latest(history)
    index = user_index(lat)
    model, data = train(lat, index, paths["model"], paths["index"])
    return (model.transform(data)
            .select("user_id", "recipe_id", F.col("rating").cast("int").alias("rating"),
                    F.col("prediction").cast("float").alias("prediction")))


def saved_model(spark: SparkSession, root: str) -> tuple[ALSModel, DataFrame]:
    """The saved model and user index, training them first if none is saved yet."""
    paths = _paths(spark, root)
    if not table_exists(spark, paths["index"]):
        retrain(spark, root)
    return ALSModel.load(paths["model"]), spark.read.parquet(paths["index"])


def evaluate(ratings_latest: DataFrame) -> DataFrame:
    """(split, pairs, rmse, mean_rmse) of a model that never saw the held-out ratings.

    Each user with two ratings or more gives the newest (ties: lowest recipe id) for the
    test.  ``mean_rmse`` is the error of predicting the training mean.  Held-out recipes that
    no training row has are left out; a split without rows has null errors.
    """
    spark = ratings_latest.sparkSession
    newest = (ratings_latest.groupBy("user_id")
              .agg(F.count("*").alias("n"), F.max_by("recipe_id", F.struct(
                  "rated_at", F.negative("recipe_id"))).alias("recipe_id"))
              .where(F.col("n") >= 2).select("user_id", "recipe_id"))
    kept = checkpointed(ratings_latest.join(newest, ["user_id", "recipe_id"], "left_anti"))
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    if kept.isEmpty():
        return splits.select("split", F.lit(0).cast("bigint").alias("pairs"),
                             *[F.lit(None).cast("double").alias(c) for c in ("rmse", "mean_rmse")])
    index = user_index(kept)
    model, data = fit(kept, index)
    held = (ratings_latest.join(newest, ["user_id", "recipe_id"], "left_semi").join(index, "user_id")
            .select("user_id", "user_index", "recipe_id", F.col("rating").cast("float").alias("rating")))
    rows = (model.transform(data).withColumn("split", F.lit("train"))
            .unionByName(model.transform(held).withColumn("split", F.lit("test")))
            .withColumn("mean", kept.agg(F.avg("rating")).scalar()))
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating").cast("double") - F.col(guess), F.lit(2.0))))
    errors = rows.groupBy("split").agg(F.count("*").alias("pairs"), error("prediction").alias("rmse"),
                                       error("mean").alias("mean_rmse"))
    return splits.join(errors, "split", "left").select(
        "split", F.coalesce("pairs", F.lit(0).cast("bigint")).alias("pairs"), "rmse", "mean_rmse")


# Jobs ---------------------------------------------------------------------------

def retrain_recommender_job(spark: SparkSession, root: str) -> DataFrame:
    return retrain(spark, root)


def recommend_all_users_job(spark: SparkSession, root: str) -> DataFrame:
    model, index = saved_model(spark, root)
    return recommend(model, index).select("user_id", "user_index", "rank", "recipe_id", "score")


def recommend_for_users_job(spark: SparkSession, root: str) -> DataFrame:
    model, index = saved_model(spark, root)
    users = (distinct_events(read_table(spark, root, "chat_events"), "postback")
             .select("user_id").distinct())
    return recommend(model, index.join(users, "user_id")).select("user_id", "rank", "recipe_id", "score")


def evaluate_recommender_job(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the recommender on ratings held out of its training."""
    return evaluate(checkpointed(latest(read_rating_logs(spark, root, quarantine=False))))
