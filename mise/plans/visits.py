"""A user's chat events grouped into visits.

Events less than half an hour apart belong to one visit.  Visits can be joined: what is known of
some events of a visit merges with what is known of others, in any order.  Events are therefore
first merged per user and hour, which leaves little of a very active user to sort, and the results
per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.plans.chat import FEEDBACK_PAYLOAD, feedback_recipe, routed

PAUSE = 30 * 60 * 1_000_000  # microseconds
COUNTS = ["events", "searches", "unanswered", "liked"]


def single_events(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Each event as a visit of its own, with what it counts for."""
    def one(is_true: Column, name: str) -> Column:
        return F.coalesce(is_true, F.lit(False)).cast("bigint").alias(name)

    text = F.col("kind") == "text"
    liked = (F.col("kind") == "postback") & feedback_recipe(F.col("postback")).isNotNull() & (
        F.regexp_extract("postback", FEEDBACK_PAYLOAD, 2) == "5")
    return routed(events, codes).select(
        "user_id", F.col("event_time").alias("started_at"), F.col("event_time").alias("ended_at"),
        F.lit(1).cast("bigint").alias("events"), one(text & (F.col("route") == "ingredient"), "searches"),
        one(text & (F.col("route") == "unknown"), "unanswered"), one(liked, "liked"))


def _merged(visits: DataFrame, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.unix_micros("started_at") - F.unix_micros(before) >= PAUSE, F.lit(True)).cast("int")
    numbered = visits.withColumn("_fresh", fresh).withColumn(
        "_visit", F.sum("_fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in COUNTS])


def merge_visits(visits: DataFrame) -> DataFrame:
    """Join the visits of each user that less than half an hour separates."""
    hourly = _merged(visits.withColumn("_hour", F.date_trunc("hour", "started_at")), "user_id", "_hour")
    return _merged(hourly, "user_id").select("user_id", "started_at", "ended_at", *COUNTS)
