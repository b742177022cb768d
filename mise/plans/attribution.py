"""Feedback presses tied to the searches that they answer.

A press belongs to the same user's latest search at or before it, at most a day earlier.  Presses
and searches are lined up per user and day, so a very active user's events are split by day, and
no press is compared with more than one search: the latest of its own day, or the last of the day
before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ["event_id", "user_id", "recipe_id", "rating", "rated_at", "search_id", "ingredient"]


def searches_before(presses: DataFrame, searches: DataFrame) -> DataFrame:
    """``presses`` (as decoded feedback) with the ``search_id`` and ``ingredient`` that each
    belongs to; presses without such a search are left out.

    ``searches`` has event_id, user_id, ingredient and event_time.  Of searches at one time the
    one with the highest id counts.
    """
    found = F.struct(F.col("event_time").alias("at"), F.col("event_id").alias("search_id"), "ingredient")
    asked = searches.select("user_id", F.to_date("event_time").alias("day"), F.col("event_time").alias("at"), found.alias("search"))
    pressed = presses.select("user_id", F.to_date("rated_at").alias("day"), F.col("rated_at").alias("at"),
                             F.struct("event_id", "recipe_id", "rating", "rated_at").alias("press"))
    # Searches sort before the presses of the same moment, as a null press comes first.
    so_far = Window.partitionBy("user_id", "day").orderBy("at", "press").rowsBetween(Window.unboundedPreceding, 0)
    lined = (asked.unionByName(pressed, allowMissingColumns=True)
             .withColumn("search", F.max("search").over(so_far)).where(F.col("press").isNotNull()))
    last = asked.groupBy("user_id", F.date_add("day", 1).alias("day")).agg(F.max("search").alias("earlier"))
    both = lined.join(last, ["user_id", "day"], "left").withColumn("search", F.coalesce("search", "earlier"))
    recent = F.unix_micros("press.rated_at") - F.unix_micros("search.at") <= F.lit(24 * 3600 * 1_000_000)
    return both.where(recent).select("press.*", "user_id", "search.search_id", "search.ingredient").select(*COLUMNS)
