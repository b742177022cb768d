"""Chat-bot message handling as batch jobs over the webhook event table.

Webhook redeliveries repeat a row with the same ``event_id``; every job here
counts an event once.  Routing, theme replies and feedback decoding are narrow
expressions plus joins against small, fixed-size tables (the ingredient
vocabulary and the five theme lists), which are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.text import int_id, trim_ws
from mise.operators.ranking import top_k
from mise.plans.matching import match_recipes_job
from mise.session import output_dir
from mise.sources.tables import read_table

# Menu words of the chat bot.
HELP, MEMBERSHIP, THEME_MENU = "小幫手", "會員專區", "主題推薦"
# The five health themes, numbered 0..4 in this order.
THEMES = ["增肌減脂", "美白", "提神醒腦", "終結疲勞", "護眼營養"]
# Feedback payload: recipe id, '_', then 1 (ordinary) or 5 (liked).
FEEDBACK_PAYLOAD = r"^([0-9]+)_([15])\z"
INT32_MAX = 2**31 - 1
# Link of a recipe page, followed by the decimal recipe id.
RECIPE_LINK = "https://recipes-a.example/recipes/"


def distinct_events(events: DataFrame, kind: str) -> DataFrame:
    """Events of one kind, one row per ``event_id``.

    Redelivered copies are identical rows, so ``distinct`` removes them with a
    hash aggregate that combines copies map-side before the shuffle.
    """
    return events.where(F.col("kind") == kind).distinct()


def theme_names(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(enumerate(THEMES)), "theme int, theme_name string")


def routed(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """``texts`` with ``route``: help, membership, theme_menu, theme, ingredient or unknown."""
    vocab = codes.select(F.col("ingredient").alias("text"), F.lit(True).alias("_known")).distinct()
    return (texts.join(vocab, "text", "left")
            .withColumn("route", F.when(F.col("text") == HELP, "help")
                        .when(F.col("text") == MEMBERSHIP, "membership")
                        .when(F.col("text") == THEME_MENU, "theme_menu")
                        .when(F.col("text").isin(THEMES), "theme")
                        .when(F.col("_known"), "ingredient")
                        .otherwise("unknown")).drop("_known"))


def classify(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """Route each text event; theme messages carry the theme's number."""
    theme = F.array_position(F.array(*[F.lit(t) for t in THEMES]), F.col("text"))
    return routed(texts, codes).select("event_id", "user_id", "text", "route",
                                       F.when(theme > 0, (theme - 1).cast("int")).alias("theme"))


def unknown_texts(events: DataFrame, codes: DataFrame) -> DataFrame:
    """The distinct texts that the bot cannot answer."""
    texts = events.where((F.col("kind") == "text") & F.col("text").isNotNull()).select("text").distinct()
    return routed(texts, codes).where(F.col("route") == "unknown").select("text")


def theme_lists(groups: DataFrame, docs: DataFrame, k: int = 5) -> DataFrame:
    """Per theme, its k smallest recipe ids with trimmed name and lowest image."""
    names = (groups.groupBy("theme", "recipe_id")
             .agg(F.min(trim_ws(F.col("recipe_name"))).alias("recipe_name")))
    ranked = top_k(names, ["theme"], [F.col("recipe_id").asc()], k)
    images = (docs.select(int_id(F.col("recipe_id")).alias("recipe_id"), "img_url")
              .where(F.col("recipe_id").isNotNull())
              .groupBy("recipe_id").agg(F.min("img_url").alias("img_url")))
    spark = groups.sparkSession
    return (ranked.join(images, "recipe_id", "left")
            .join(F.broadcast(theme_names(spark)), "theme")
            .select("theme", "theme_name", F.col("rank").cast("int"), "recipe_id",
                    "recipe_name", "img_url"))


def feedback_recipe(payload: Column) -> Column:
    """The recipe id of a well-formed feedback payload, else null."""
    rid = F.when(payload.rlike(FEEDBACK_PAYLOAD), F.regexp_extract(payload, FEEDBACK_PAYLOAD, 1).try_cast("bigint"))
    return F.when(rid <= INT32_MAX, rid)


def decode_feedback(postbacks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split postback events into rating rows and rejects with a reason."""
    p = F.col("postback")
    rid_long = feedback_recipe(p)
    ok_shape, valid = F.coalesce(p.rlike(FEEDBACK_PAYLOAD), F.lit(False)), rid_long.isNotNull()
    reason = (F.when(p.isNull(), "missing payload")
              .when(p == "", "empty payload")
              .when(~ok_shape, "payload is not <recipe id>_1 or <recipe id>_5")
              .otherwise("recipe id out of range"))
    good = postbacks.where(valid).select(
        "event_id", "user_id", rid_long.alias("recipe_id"),
        F.regexp_extract(p, FEEDBACK_PAYLOAD, 2).cast("int").alias("rating"),
        F.col("event_time").alias("rated_at"))
    bad = postbacks.where(~valid).select("event_id", "user_id", "postback", "event_time",
                                         reason.alias("reason"))
    return good, bad


def cards(matches: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per search: its ranked recipes as reply cards, in rank order."""
    images = (docs.select(int_id(F.col("recipe_id")).alias("recipe_id"), "img_url")
              .where(F.col("recipe_id").isNotNull())
              .groupBy("recipe_id").agg(F.min("img_url").alias("image")))
    rid = F.col("recipe_id").cast("string")
    card = F.struct(F.col("rank").cast("int").alias("rank"), "recipe_id",
                    F.col("recipe_name").alias("title"), "image",
                    F.concat(F.lit(RECIPE_LINK), rid).alias("link"),
                    F.concat(rid, F.lit("_1")).alias("ordinary"),
                    F.concat(rid, F.lit("_5")).alias("liked"))
    return (matches.join(images, "recipe_id", "left")
            .groupBy("event_id", "user_id")
            .agg(F.array_sort(F.collect_list(card)).alias("cards")))


# Jobs ---------------------------------------------------------------------------

def classify_messages_job(spark: SparkSession, root: str) -> DataFrame:
    texts = distinct_events(read_table(spark, root, "chat_events"), "text")
    return classify(texts, read_table(spark, root, "ingredient_codes"))


def theme_recipes_job(spark: SparkSession, root: str) -> DataFrame:
    return theme_lists(read_table(spark, root, "recipe_groups"),
                       read_table(spark, root, "recipe_docs"))


def theme_replies_job(spark: SparkSession, root: str) -> DataFrame:
    texts = distinct_events(read_table(spark, root, "chat_events"), "text")
    themed = classify(texts, read_table(spark, root, "ingredient_codes")).where(
        F.col("route") == "theme")
    lists = theme_lists(read_table(spark, root, "recipe_groups"),
                        read_table(spark, root, "recipe_docs"))
    return themed.join(F.broadcast(lists), "theme").select(
        "event_id", "user_id", "theme", "rank", "recipe_id", "recipe_name", "img_url")


def feedback_to_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    postbacks = distinct_events(read_table(spark, root, "chat_events"), "postback")
    good, bad = decode_feedback(postbacks)
    bad.write.mode("overwrite").parquet(output_dir(spark, root, "feedback", "quarantine"))
    return good


def result_cards_job(spark: SparkSession, root: str) -> DataFrame:
    return cards(match_recipes_job(spark, root), read_table(spark, root, "recipe_docs"))
