"""Recommendations for users whom the trained recommender does not know yet.

The model's recipe factors stay as they are.  A new user's factors are those that fit their own
ratings best, a small least-squares problem.  What it needs of a user's ratings are sums, which
Spark adds up before it shuffles them, so a user with very many ratings costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.plans import recommend
from mise.plans.chat import decode_feedback, distinct_events
from mise.plans.ratings import latest, read_rating_logs, user_index
from mise.plans.recommend import BLOCK, K, RANK, REG, fit
from mise.sources.store import checkpointed
from mise.sources.tables import read_table


def new_user_factors(ratings: DataFrame, recipes: DataFrame) -> DataFrame:
    """(user_id, features): least-squares factors from ``ratings`` (user_id, recipe_id, rating)
    and ``recipes`` (recipe_id, features), with the model's own penalty per rating."""
    v = [F.col("features")[k].cast("double") for k in range(RANK)]
    sums = [F.sum(v[i] * v[j]) for i in range(RANK) for j in range(i + 1)] + [F.sum(F.col("rating") * x) for x in v]
    added = ratings.join(recipes, "recipe_id").groupBy("user_id").agg(
        F.count("*").alias("n"), F.array(*sums).alias("sums"))
    lower = np.tril_indices(RANK)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            sums = np.array(batch["sums"].tolist())
            squares = np.zeros((len(batch), RANK, RANK))
            squares[:, lower[0], lower[1]] = squares[:, lower[1], lower[0]] = sums[:, :-RANK]
            squares += REG * batch["n"].to_numpy()[:, None, None] * np.eye(RANK)
            yield pd.DataFrame({"user_id": batch["user_id"],
                                "features": list(np.linalg.solve(squares, sums[:, -RANK:, None])[:, :, 0])})

    return added.mapInPandas(solve, "user_id string, features array<double>")


def best_recipes(users: DataFrame, recipes: DataFrame, k: int = K) -> DataFrame:
    """(user_id, rank, recipe_id, score): chosen as for the users whom the recommender knows."""
    return recommend.best_recipes(users, recipes, k, BLOCK)


def fold_in(training: DataFrame, feedback: DataFrame) -> DataFrame:
    """Recommendations for the users of ``feedback`` who have no rating in ``training``."""
    rated = checkpointed(latest(training))
    if rated.isEmpty():
        return rated.sparkSession.createDataFrame([], "user_id string, rank int, recipe_id int, score float")
    model, _ = fit(rated, user_index(rated))
    recipes = checkpointed(model.itemFactors.select(F.col("id").alias("recipe_id"), "features"))
    new = latest(feedback.join(rated.select("user_id").distinct(), "user_id", "left_anti"))
    return best_recipes(new_user_factors(new, recipes), recipes)


def fold_in_new_users_job(spark: SparkSession, root: str, as_of: str = "2026-03-02") -> DataFrame:
    """Five recipes for each user who pressed buttons but has no rating before ``as_of``."""
    logs = read_rating_logs(spark, root, quarantine=False).where(F.col("log_day") < F.lit(as_of).cast("date"))
    feedback, _ = decode_feedback(distinct_events(read_table(spark, root, "chat_events"), "postback"))
    return fold_in(logs, feedback)
