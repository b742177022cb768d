"""Photo-detector console output to detected ingredients and photo searches.

The detector prints a layer dump, a timing line ending in ``milli-seconds.`` and
then one ``Label: NN%`` line per detection.  Parsing is a split of the text after
the marker into lines, kept in order with ``posexplode``; everything stays in
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.text import trim_ws
from mise.operators.ranking import latest_by
from mise.plans.chat import distinct_events
from mise.plans.matching import coded_names, match, user_styles
from mise.sources.tables import read_table

MARKER = "milli-seconds."
AFTER_MARKER = r"(?s)milli-seconds\.(.*)$"
DETECTION_LINE = r"^(.*?):\s*([0-9]+)%$"

# Detector labels and the Chinese ingredient names they stand for.
LABEL_NAMES = [("Carrot", "紅蘿蔔"), ("Tomato", "番茄"), ("Cucumber", "黃瓜"),
               ("Cheese", "起司"), ("Cabbage", "甘藍")]


def parse(logs: DataFrame) -> DataFrame:
    """(image_id, run_at, position, label, confidence) for each detection line."""
    after = F.regexp_extract(F.col("output"), AFTER_MARKER, 1)
    lines = F.filter(F.split(after, r"\r?\n"), lambda ln: ln.rlike(DETECTION_LINE) & (
        trim_ws(F.regexp_extract(ln, DETECTION_LINE, 1)) != "") & F.regexp_extract(
        ln, DETECTION_LINE, 2).try_cast("int").isNotNull())
    return (
        logs.where(F.col("output").contains(MARKER))
        .select("image_id", "run_at", F.posexplode(lines).alias("pos", "line"))
        .select("image_id", "run_at", (F.col("pos") + 1).cast("int").alias("position"),
                trim_ws(F.regexp_extract("line", DETECTION_LINE, 1)).alias("label"),
                F.regexp_extract("line", DETECTION_LINE, 2).try_cast("int").alias("confidence"))
    )


def top_per_image(detections: DataFrame, logs: DataFrame) -> DataFrame:
    """Per image, the best detection of its latest run, translated; unmapped gives none."""
    spark = detections.sparkSession
    latest_run = logs.groupBy("image_id").agg(F.max("run_at").alias("run_at"))
    best = latest_by(
        detections.join(latest_run, ["image_id", "run_at"], "left_semi")
        .withColumn("neg_position", -F.col("position")),
        ["image_id"], ["confidence", "neg_position"])
    names = F.broadcast(spark.createDataFrame(LABEL_NAMES, "label string, ingredient string"))
    return best.join(names, "label").select("image_id", "label", "confidence", "ingredient")


def photo_searches(events: DataFrame, top: DataFrame, codes: DataFrame) -> DataFrame:
    """One search per image event whose detected ingredient is a coded name."""
    images = distinct_events(events, "image").select("event_id", "user_id", "image_id")
    known = coded_names(codes).select("ingredient").distinct()
    return (images.join(top.select("image_id", "ingredient"), "image_id")
            .join(known, "ingredient", "left_semi"))


# Jobs ---------------------------------------------------------------------------

def parse_detections_job(spark: SparkSession, root: str) -> DataFrame:
    return parse(read_table(spark, root, "detector_logs"))


def top_detections_job(spark: SparkSession, root: str) -> DataFrame:
    logs = read_table(spark, root, "detector_logs")
    return top_per_image(parse(logs), logs)


def match_from_images_job(spark: SparkSession, root: str) -> DataFrame:
    logs = read_table(spark, root, "detector_logs")
    events = read_table(spark, root, "chat_events")
    codes = read_table(spark, root, "ingredient_codes")
    searches = photo_searches(events, top_per_image(parse(logs), logs), codes)
    ranked = match(searches.select("event_id", "user_id", "ingredient", "image_id"),
                   user_styles(read_table(spark, root, "profiles")), codes,
                   read_table(spark, root, "recipe_docs"))
    return ranked.select(
        "event_id", "user_id", "image_id", "ingredient", "rank", "recipe_id", "recipe_name",
        "preferred", "total")
