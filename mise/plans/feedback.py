"""How users take the recipes they are shown.

A feedback press names a user and a recipe, not the search it answers.  It belongs to
the latest card of that user and recipe shown before it, an as-of join.  Cards and
presses of one user, recipe and day are put in time order by a window; the last card of
each day is then carried to later days over one row per day.  So a very active user's
events spread over days instead of loading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.plans.chat import decode_feedback
from mise.plans.matching import match_recipes_job
from mise.sources.store import checkpointed
from mise.sources.tables import read_table

PAIR = ["user_id", "recipe_id"]


def answered_cards(cards: DataFrame, feedback: DataFrame) -> DataFrame:
    """(search_id, recipe_id, rating): the newest feedback that belongs to each card.

    ``cards`` has event_id, user_id, recipe_id and shown_at; ``feedback`` has event_id, user_id,
    recipe_id, rating and rated_at.  Of cards shown at one time, the highest search wins.
    """
    shown = cards.select(*PAIR, F.col("shown_at").alias("at"), F.lit(0).alias("press"), "event_id",
                         F.lit(None).cast("int").alias("rating"), F.col("event_id").alias("search_id"))
    pressed = feedback.select(*PAIR, F.col("rated_at").alias("at"), F.lit(1).alias("press"), "event_id",
                              "rating", F.lit(None).cast("bigint").alias("search_id"))
    events = shown.unionByName(pressed).withColumn("day", F.to_date("at"))
    so_far = (Window.partitionBy(*PAIR, "day").orderBy("at", "press", "event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier_days = (Window.partitionBy(*PAIR).orderBy("day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    last_of_day = F.max_by("search_id", F.when(F.col("press") == 0, F.struct("at", "event_id")))
    carried = (events.groupBy(*PAIR, "day").agg(last_of_day.alias("last"))
               .select(*PAIR, "day", F.last("last", ignorenulls=True).over(earlier_days).alias("carried")))
    owned = (events.withColumn("same_day", F.last("search_id", ignorenulls=True).over(so_far))
             .where(F.col("press") == 1).join(carried, [*PAIR, "day"])
             .withColumn("search_id", F.coalesce("same_day", "carried"))
             .where(F.col("search_id").isNotNull()))
    return owned.groupBy("search_id", "recipe_id").agg(
        F.max_by("rating", F.struct("at", "event_id")).alias("rating"))


def feedback_rates(cards: DataFrame, feedback: DataFrame) -> DataFrame:
    """(rank, preferred, shown, liked, ordinary) over all cards; unanswered cards count as shown."""
    answers = answered_cards(cards, feedback).withColumnRenamed("search_id", "event_id")
    return (cards.join(answers, ["event_id", "recipe_id"], "left").groupBy("rank", "preferred")
            .agg(F.count("*").alias("shown"), F.count_if(F.col("rating") == 5).alias("liked"),
                 F.count_if(F.col("rating") == 1).alias("ordinary")))


def recommendation_feedback_job(spark: SparkSession, root: str) -> DataFrame:
    """How often shown recipes are liked, by rank and by match with the user's styles."""
    events = read_table(spark, root, "chat_events")
    times = (events.where(F.col("kind") == "text")
             .groupBy("event_id").agg(F.min("event_time").alias("shown_at")))
    cards = checkpointed(match_recipes_job(spark, root).join(times, "event_id"))
    presses, _ = decode_feedback(events.where(F.col("kind") == "postback"))
    return feedback_rates(cards, presses.distinct())
