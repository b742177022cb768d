"""Streaming jobs over the chat webhook events and the daily rating logs.

Every query reads with a declared schema (no inference), starts from the
earliest data, keeps its progress in a checkpoint folder under the shared folder
and runs with ``availableNow`` so a call processes everything present and stops.
A stop and restart resumes from the checkpoint: file sinks commit each batch
exactly once, and ``foreachBatch`` writers overwrite a folder named after the
batch id, so a replayed batch replaces its earlier output instead of adding to it.

Redelivered webhook events (same ``event_id``) are dropped with streaming
de-duplication.  It keeps one key per event id in the state store (RocksDB when
configured), partitioned by event id across tasks; no watermark is set, because
redeliveries and late arrivals are accepted however late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mise.operators.ranking import latest_by
from mise.plans.attribution import COLUMNS, searches_before
from mise.plans.catalog import recipe_facts, recipe_ingredient
from mise.plans.chat import decode_feedback
from mise.plans.matching import (MATCH_COLUMNS, K, best_from_index, candidate_index,
                                 coded_names, name_candidates, user_styles)
from mise.plans.ratings import RATING_COLUMNS, parse_logs
from mise.plans.visits import merge_visits, single_events
from mise.sources.store import checkpointed, folder_exists
from mise.sources.tables import SCHEMAS

TOPIC_COLUMNS = ["event_id", "key", "value", "event_time"]
# Message timestamps keep microseconds (the JSON default keeps milliseconds).
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# Sources --------------------------------------------------------------------------

def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of one table, from its earliest file.

    ``path`` is a folder of files (new files are picked up as they land) or a
    single file, which is read through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
             partition_by: list[str] | None = None) -> None:
    """Append a stream to a file sink (exactly once through the sink's commit log)."""
    w = df.writeStream.format(fmt).outputMode("append").option("path", path)
    if fmt == "json":
        w = w.option("timestampFormat", JSON_TIME)
    if partition_by:
        w = w.partitionBy(*partition_by)
    run(w, checkpoint)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing a replayed batch.

    JSON repeats its field names and most of its values in every row, so it is compressed.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = writer.option("compression", "gzip")
    writer.save(f"{path}/batch_id={batch_id}")


# Chat events ----------------------------------------------------------------------

def copy_events(events: DataFrame, sink: str, checkpoint: str) -> None:
    """Every event row exactly once, unchanged (redelivered copies included)."""
    to_files(events, sink, checkpoint)


def searches(events: DataFrame, codes: DataFrame, coded_only: bool) -> DataFrame:
    """Distinct text events whose exact text is an ingredient name."""
    names = coded_names(codes) if coded_only else codes
    vocab = names.select(F.col("ingredient").alias("text")).distinct()
    return (events.where(F.col("kind") == "text")
            .join(vocab, "text", "left_semi")
            .dropDuplicates(["event_id"]))


def publish_searches(events: DataFrame, codes: DataFrame, topic: str, checkpoint: str) -> None:
    """Keyed messages (user id, ingredient) for every known-ingredient search."""
    msgs = searches(events, codes, coded_only=False).select(
        "event_id", F.col("user_id").alias("key"), F.col("text").alias("value"), "event_time")
    to_files(msgs, topic, checkpoint, fmt="json")


def publish_feedback(events: DataFrame, topic: str, checkpoint: str) -> None:
    """Keyed messages (user id, payload) for every feedback button press."""
    msgs = (events.where(F.col("kind") == "postback").dropDuplicates(["event_id"])
            .select("event_id", F.col("user_id").alias("key"), F.col("postback").alias("value"),
                    "event_time"))
    to_files(msgs, topic, checkpoint, fmt="json")


def ingest_feedback(events: DataFrame, history: str, quarantine: str, checkpoint: str) -> None:
    """Decode feedback presses and append ratings to the rating history."""
    postbacks = events.where(F.col("kind") == "postback").dropDuplicates(["event_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = decode_feedback(batch)
        overwrite_batch(good, history, batch_id)
        overwrite_batch(bad, quarantine, batch_id)

    run(postbacks.writeStream.foreachBatch(write), checkpoint)


def static_matcher(codes: DataFrame, docs: DataFrame, profiles: DataFrame
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialised candidate index, user styles and result-card facts for the stream."""
    facts = checkpointed(recipe_facts(docs))
    index = checkpointed(candidate_index(name_candidates(codes, recipe_ingredient(docs, facts),
                                                         facts), K))
    styles = checkpointed(user_styles(profiles))
    return index, styles, facts


def card_images(index: DataFrame, facts: DataFrame) -> DataFrame:
    """(ingredient, shown): sub-category and image of each recipe in an ingredient's index row."""
    cards = facts.select("recipe_id", F.struct(F.get(F.col("subcategories"), 0).alias("subcategory"),
                                               F.col("img_url").alias("image")).alias("card"))
    listed = F.concat(F.col("top"), F.flatten(F.map_values("by_style")))
    return (index.select("ingredient", F.explode(F.array_distinct(F.transform(listed, lambda c: c["recipe_id"]))).alias("recipe_id"))
            .join(cards, "recipe_id").groupBy("ingredient")
            .agg(F.map_from_entries(F.collect_list(F.struct("recipe_id", "card"))).alias("shown")))


def match_stream(events: DataFrame, codes: DataFrame, docs: DataFrame, profiles: DataFrame,
                 results: str, topic: str, checkpoint: str) -> None:
    """Rank five recipes per arriving search; write rows and a result message per batch."""
    index, styles, facts = static_matcher(codes, docs, profiles)
    pictured = checkpointed(index.join(card_images(index, facts), "ingredient"))
    found = searches(events, codes, coded_only=True).select(
        "event_id", "user_id", F.col("text").alias("ingredient"))

    def item(card: Column, place: Column) -> Column:
        shown = F.col("shown")[card["recipe_id"]]
        return F.struct((place + 1).cast("int").alias("rank"), card["recipe_id"].alias("recipe_id"),
                        card["recipe_name"].alias("recipe_name"), shown["subcategory"].alias("subcategory"),
                        shown["image"].alias("image"))

    def row(card: Column, place: Column) -> Column:
        return F.struct((place + 1).cast("int").alias("rank"), card["recipe_id"].alias("recipe_id"),
                        card["recipe_name"].alias("recipe_name"), (~card["not_preferred"]).alias("preferred"),
                        card["total"].alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # The answer depends on the ingredient and the user's styles only, so it is worked out once
        # for each such pair, rows and message alike, and searches are joined to it.
        asked = checkpointed(batch.join(styles, "user_id", "left").withColumn(
            "styles", F.coalesce("styles", F.array().cast("array<string>"))))
        best = checkpointed(best_from_index(asked.select("ingredient", "styles").distinct(), pictured, K)
                            .select("ingredient", "styles", "shown", "best"))
        answers = checkpointed(best.where(F.size("best") > 0).select(
            "ingredient", "styles", F.transform("best", row).alias("rows"),
            F.to_json(F.transform("best", item)).alias("value")))
        answered = asked.join(answers, ["ingredient", "styles"])
        overwrite_batch(answered.select("event_id", "user_id", "ingredient", F.inline("rows")).select(*MATCH_COLUMNS),
                        results, batch_id)
        overwrite_batch(answered.select(F.to_json(F.struct("event_id", "user_id")).alias("key"), "value"),
                        topic, batch_id, fmt="json")

    run(found.writeStream.foreachBatch(write), checkpoint)


RESULT_ITEMS = ("array<struct<rank:int,recipe_id:bigint,recipe_name:string,"
                "subcategory:string,image:string>>")


def decode_results(messages: DataFrame) -> DataFrame:
    """Result messages back to one row per (search, rank)."""
    key = F.from_json("key", "event_id bigint, user_id string")
    return (messages.select(key.alias("k"), F.from_json("value", RESULT_ITEMS).alias("items"))
            .select("k.event_id", "k.user_id", F.explode("items").alias("i"))
            .select("event_id", "user_id", "i.rank", "i.recipe_id", "i.recipe_name",
                    "i.subcategory", "i.image"))


# Visits and answered searches ---------------------------------------------------------

def store_visits(events: DataFrame, codes: DataFrame, store: str, checkpoint: str) -> None:
    """Add what each batch knows of its users' visits to ``store``.

    ``merge_visits`` over the whole store gives the visits.  They do not depend on how events
    were cut into batches or in which order they came, and none waits for a later event.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(merge_visits(single_events(batch, codes)), store, batch_id)

    run(events.dropDuplicates(["event_id"]).writeStream.foreachBatch(write), checkpoint)


PAIRS = ("event_id bigint, user_id string, recipe_id bigint, rating int, rated_at timestamp, search_id bigint, "
         "ingredient string")
SEARCHES = "event_id bigint, user_id string, ingredient string, event_time timestamp, day date"
PRESSES = "event_id bigint, user_id string, recipe_id bigint, rating int, rated_at timestamp, day date"


def _add_rows(df: DataFrame, path: str, batch_id: int) -> None:
    """Write rows by month and batch; a replayed batch replaces its earlier output."""
    (df.withColumn("month", F.trunc("day", "month")).withColumn("batch_id", F.lit(batch_id)).repartition("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch_id").parquet(path))


def _rows_of_days(spark: SparkSession, path: str, columns: str, days: DataFrame, batch_id: int) -> DataFrame:
    """Rows up to a batch for the (user_id, day) rows of ``days``; other months are not read."""
    if not folder_exists(spark, path):  # no batch has had such rows yet
        return spark.createDataFrame([], columns)
    first, last = days.agg(F.min("day"), F.max("day")).first()
    return (spark.read.schema(f"{columns}, month date, batch_id bigint").parquet(path)
            .where(F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last)) & F.col("day").between(first, last)
                   & (F.col("batch_id") <= batch_id))
            .join(days, ["user_id", "day"], "left_semi"))


def attribute_feedback(events: DataFrame, codes: DataFrame, store: str, checkpoint: str) -> None:
    """Tie feedback presses to searches as both arrive, in any order.

    Searches and presses are kept by month and day.  A batch looks again at the users it names, on its own
    days and the days beside them, so a search that comes after its press still finds it, and the
    work follows the batch, not the history.  ``attributed_feedback`` reads the result.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, checkpointed(batch)
        names = codes.select(F.col("ingredient").alias("text")).distinct()
        searched = batch.where(F.col("kind") == "text").join(names, "text", "left_semi").select(
            "event_id", "user_id", F.col("text").alias("ingredient"), "event_time", F.to_date("event_time").alias("day"))
        pressed = decode_feedback(batch.where(F.col("kind") == "postback"))[0].withColumn("day", F.to_date("rated_at"))
        _add_rows(searched, f"{store}/searches", batch_id)
        _add_rows(pressed, f"{store}/presses", batch_id)
        touched = searched.select("user_id", "day").unionByName(pressed.select("user_id", "day"))
        near = checkpointed(touched.select("user_id", F.explode(F.array(
            F.date_sub("day", 1), "day", F.date_add("day", 1))).alias("day")).distinct())
        pairs = spark.createDataFrame([], PAIRS)
        if not near.isEmpty():
            pairs = searches_before(_rows_of_days(spark, f"{store}/presses", PRESSES, near, batch_id),
                                    _rows_of_days(spark, f"{store}/searches", SEARCHES, near, batch_id))
        overwrite_batch(pairs, f"{store}/pairs", batch_id)

    kept = events.where(F.col("kind").isin("text", "postback")).dropDuplicates(["event_id"])
    run(kept.writeStream.foreachBatch(write), checkpoint)


def attributed_feedback(spark: SparkSession, store: str) -> DataFrame:
    """Each press with the latest search found for it in any batch."""
    pairs = spark.read.schema(f"{PAIRS}, batch_id bigint").parquet(f"{store}/pairs")
    # Every batch that looks at a press knows all searches that an earlier one knew.
    return latest_by(pairs, ["event_id"], ["batch_id"]).select(*COLUMNS)


# Rating logs ----------------------------------------------------------------------

def ingest_logs(lines: DataFrame, history: str, quarantine: str, checkpoint: str) -> None:
    """Append every valid log line to the history (partitioned by file day) and
    quarantine the rest; input files are never deleted or moved."""
    good, bad = parse_logs(lines)
    to_files(good.select(*RATING_COLUMNS), history, f"{checkpoint}/history",
             partition_by=["log_day"])
    to_files(bad, quarantine, f"{checkpoint}/quarantine")
