"""Streams equal their batch versions across batch splits and after a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from mise.plans.visits import merge_visits
from mise.plans.chat import decode_feedback, distinct_events
from mise.sources.tables import read_table
from mise.streaming import jobs
from mise.streaming import queries
from tests.compare import spark_rows


def land(spark, root, folder, parts, which):
    """Write chat events split into ``parts`` files; land only the parts in ``which``."""
    events = read_table(spark, root, "chat_events")
    for p in which:
        (events.where(F.abs(F.hash("event_id", "received_at")) % parts == p).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/staging/{p}"))
        src = f"{folder}/staging/{p}"
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), f"{folder}/landing/part-{p}.parquet")


def test_feedback_ingest_survives_restart_and_batch_splits(spark, small_root, scratch):
    os.makedirs(f"{scratch}/landing")
    land(spark, small_root, scratch, 4, [0, 1])
    stream = lambda: jobs.read_stream(spark, f"{scratch}/landing", "chat_events", 1)
    jobs.ingest_feedback(stream(), f"{scratch}/history", f"{scratch}/q", f"{scratch}/ck")
    land(spark, small_root, scratch, 4, [2, 3])
    jobs.ingest_feedback(stream(), f"{scratch}/history", f"{scratch}/q", f"{scratch}/ck")
    jobs.ingest_feedback(stream(), f"{scratch}/history", f"{scratch}/q", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/history").select(
        "event_id", "user_id", "recipe_id", "rating", "rated_at")
    want, _ = decode_feedback(distinct_events(read_table(spark, small_root, "chat_events"), "postback"))
    assert spark_rows(got) == spark_rows(want)


def test_visits_and_answers_do_not_depend_on_batches(spark, small_root, scratch):
    """Events land in random order, in four files read one by one, with a restart between."""
    codes = read_table(spark, small_root, "ingredient_codes")
    for parts in ([0, 1], [2, 3]):
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        land(spark, small_root, scratch, 4, parts)
        for _ in range(2):
            stream = lambda: jobs.read_stream(spark, f"{scratch}/landing", "chat_events", 1)
            jobs.store_visits(stream(), codes, f"{scratch}/visits", f"{scratch}/ck1")
            jobs.attribute_feedback(stream(), codes, f"{scratch}/answers", f"{scratch}/ck2")
    visits = merge_visits(spark.read.parquet(f"{scratch}/visits"))
    assert spark_rows(visits) == spark_rows(queries.chat_sessions_stream_job(spark, small_root))
    answers = jobs.attributed_feedback(spark, f"{scratch}/answers")
    assert spark_rows(answers) == spark_rows(queries.search_feedback_stream_job(spark, small_root))


def test_result_messages_take_little_space(spark, scratch):
    rows = spark.range(5000).selectExpr("cast(id as string) as key", "repeat('recipe', 20) as value").coalesce(1)
    jobs.overwrite_batch(rows, f"{scratch}/topic", 0, fmt="json")
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/topic")
    assert stored.selectExpr("sum(length)").first()[0] < 5000 * 120 / 4
    assert spark_rows(spark.read.schema("key string, value string").json(f"{scratch}/topic").select("key", "value")) == spark_rows(rows)
