"""The streaming jobs as (spark, root) functions over the raw tables.

Each reads ``<root>/<table>.parquet`` as a file stream, runs to the end of the
available input and returns the sink's committed content as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from mise.plans.visits import merge_visits
from mise.session import state_dir
from mise.sources.tables import SCHEMAS, read_table, table_path
from mise.streaming import jobs
from mise.streaming.jobs import JSON_TIME, TOPIC_COLUMNS

TOPIC_SCHEMA = "event_id bigint, key string, value string, event_time timestamp"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a topic folder written by the publishers."""
    return (spark.read.schema(TOPIC_SCHEMA).option("timestampFormat", JSON_TIME).json(path)
            .select(*TOPIC_COLUMNS))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return jobs.read_stream(spark, table_path(root, "chat_events"), "chat_events")


def read_chat_stream_job(spark: SparkSession, root: str) -> DataFrame:
    base = state_dir(spark, table_path(root, "chat_events"), "streams", "chat_events")
    jobs.copy_events(_events(spark, root), f"{base}/data", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/data")


def publish_searches_job(spark: SparkSession, root: str) -> DataFrame:
    base = state_dir(spark, table_path(root, "chat_events"), "streams", "search_topic")
    jobs.publish_searches(_events(spark, root), read_table(spark, root, "ingredient_codes"),
                          f"{base}/data", f"{base}/checkpoint")
    return read_topic(spark, f"{base}/data")


def publish_feedback_job(spark: SparkSession, root: str) -> DataFrame:
    base = state_dir(spark, table_path(root, "chat_events"), "streams", "feedback_topic")
    jobs.publish_feedback(_events(spark, root), f"{base}/data", f"{base}/checkpoint")
    return read_topic(spark, f"{base}/data")


def ingest_feedback_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    base = state_dir(spark, table_path(root, "chat_events"), "streams", "feedback_ratings")
    jobs.ingest_feedback(_events(spark, root), f"{base}/history", f"{base}/quarantine",
                         f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/history").select(
        "event_id", "user_id", "recipe_id", "rating", "rated_at")


def chat_sessions_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Every user's visits, with what was searched, left unanswered and liked in each."""
    base = state_dir(spark, table_path(root, "chat_events"), "streams", "visits")
    jobs.store_visits(_events(spark, root), read_table(spark, root, "ingredient_codes"), f"{base}/data", f"{base}/checkpoint")
    return merge_visits(spark.read.parquet(f"{base}/data"))


def search_feedback_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Feedback presses with the search that each answers."""
    base = state_dir(spark, table_path(root, "chat_events"), "streams", "search_feedback")
    jobs.attribute_feedback(_events(spark, root), read_table(spark, root, "ingredient_codes"), f"{base}/data", f"{base}/checkpoint")
    return jobs.attributed_feedback(spark, f"{base}/data")


def _match_stream(spark: SparkSession, root: str) -> str:
    base = state_dir(spark, table_path(root, "chat_events"), "streams", "matches")
    jobs.match_stream(_events(spark, root), read_table(spark, root, "ingredient_codes"),
                      read_table(spark, root, "recipe_docs"), read_table(spark, root, "profiles"),
                      f"{base}/results", f"{base}/result_topic", f"{base}/checkpoint")
    return base


def read_results_job(spark: SparkSession, root: str) -> DataFrame:
    base = _match_stream(spark, root)
    messages = spark.read.schema("key string, value string").json(f"{base}/result_topic")
    return jobs.decode_results(messages)


def ingest_daily_logs(spark: SparkSession, landing: str, target: str,
                      files_per_batch: int = 31) -> DataFrame:
    """Ingest daily log files from ``landing`` into ``target``/history; return the history.

    Each micro-batch takes at most ``files_per_batch`` new daily files (a month by
    default), which bounds batch size when a backlog of days is ingested at once.
    """
    lines = (spark.readStream.schema(SCHEMAS["rating_log"])
             .option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", "true").parquet(landing))
    jobs.ingest_logs(lines, f"{target}/history", f"{target}/quarantine", f"{target}/checkpoint")
    return spark.read.parquet(f"{target}/history").select(
        "user_id", "recipe_id", "rating", "rated_at", F.col("log_day").cast("date"))
