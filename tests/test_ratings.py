"""Rating log parsing, latest ratings, user index and feedback decoding."""

from __future__ import annotations

import datetime as dt

from mise.plans.chat import decode_feedback
from mise.plans.ratings import latest, parse_logs, user_index
from tests.fixtures import table

T0 = dt.datetime(2026, 1, 1)


def test_log_lines_are_typed_or_quarantined(spark):
    # Log lines made up for the test, including deliberately broken ones.
    lines = table(spark, "rating_log", [
        ("u1", "10", "5", "2026-01-02 10:00:00", "2026-01-02"),
        ("u1", " 11 ", "1", "2026-01-02T10:00:00Z", "2026-01-03"),
        ("u1", "12", "0", "2026-01-02 10:00:00", "2026-01-02"),
        ("u1", "13", "5.0", "2026-01-02 10:00:00", "2026-01-02"),
        ("u1", "14", "five", "2026-01-02 10:00:00", "2026-01-02"),
        ("u1", "15", "-1", "2026-01-02 10:00:00", "2026-01-02"),
        ("", "16", "5", "2026-01-02 10:00:00", "2026-01-02"),
        ("u1", "12.0", "5", "2026-01-02 10:00:00", "2026-01-02"),
        ("u1", "abc", "5", "2026-01-02 10:00:00", "2026-01-02"),
        ("u1", "17", "5", "2026/13/40 99:00:00", "2026-01-02"),
        ("u1", "18", "5", "2026-02-30 10:00:00", "2026-01-02"),
        ("u1", "19", "5", "2026-01-02 23:59:60", "2026-01-02"),
        ("u1", "20", "5", None, "2026-01-02"),
        ("u1", "21", "3", "2026-01-02 10:00:00Z", "2026-01-02"),
        ("u1", "99999999999", "3", "2026-01-02 10:00:00", "2026-01-02"),
    ])
    good, bad = parse_logs(lines)
    assert sorted((r.recipe_id, r.rating, r.rated_at) for r in good.collect()) == [
        (10, 5, dt.datetime(2026, 1, 2, 10)), (11, 1, dt.datetime(2026, 1, 2, 10))]
    assert bad.count() == 12
    assert bad.where("reason is null").count() == 0


def test_latest_rating_wins_whatever_the_arrival_order(spark):
    rows = spark.createDataFrame(
        [("u", 1, 1, dt.datetime(2026, 1, 5)), ("u", 1, 5, dt.datetime(2026, 1, 4)),
         ("u", 1, 5, dt.datetime(2026, 1, 4)), ("v", 1, 2, T0), ("v", 1, 4, T0)],
        "user_id string, recipe_id int, rating int, rated_at timestamp")
    got = {(r.user_id, r.recipe_id): r.rating for r in latest(rows).collect()}
    assert got == {("u", 1): 1, ("v", 1): 4}


def test_user_index_is_dense_most_active_first(spark):
    rows = spark.createDataFrame(
        [("b", i, 1, T0) for i in range(3)] + [("a", i, 1, T0) for i in range(3)] +
        [("c", 1, 1, T0)] + [(f"z{i:03d}", 1, 1, T0) for i in range(50)],
        "user_id string, recipe_id int, rating int, rated_at timestamp")
    got = {r.user_id: r.user_index for r in user_index(rows).collect()}
    assert got["a"] == 0 and got["b"] == 1 and got["c"] == 2
    assert sorted(got.values()) == list(range(len(got)))
    assert got["z000"] == 3 and got["z049"] == 52


def test_feedback_payloads(spark):
    ev = table(spark, "chat_events", [
        (1, "u", "postback", None, "123_5", None, T0, T0),
        (2, "u", "postback", None, "123_1", None, T0, T0),
        (3, "u", "postback", None, "123", None, T0, T0),
        (4, "u", "postback", None, "abc_5", None, T0, T0),
        (5, "u", "postback", None, "123_3", None, T0, T0),
        (6, "u", "postback", None, " 123_5", None, T0, T0),
        (7, "u", "postback", None, "", None, T0, T0),
        (8, "u", "postback", None, None, None, T0, T0),
        (9, "u", "postback", None, "99999999999_5", None, T0, T0)])
    good, bad = decode_feedback(ev)
    assert sorted((r.event_id, r.recipe_id, r.rating) for r in good.collect()) == [
        (1, 123, 5), (2, 123, 1)]
    assert sorted(r.event_id for r in bad.collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_unpivot_round_trip(spark):
    from pyspark.sql import functions as F

    from mise.plans.ratings import unpivot_matrix

    long = spark.createDataFrame([("u1", 10, 5), ("u1", 11, 1), ("u2", 11, 4)],
                                 "user_id string, recipe_id int, rating int")
    wide = (long.withColumn("recipe_id", F.col("recipe_id").cast("string"))
            .groupBy("user_id").pivot("recipe_id", ["10", "11", "12"]).agg(F.first("rating"))
            .na.fill(0))
    got = sorted(tuple(r) for r in unpivot_matrix(wide).collect())
    assert got == [("u1", 10, 5), ("u1", 11, 1), ("u2", 11, 4)]


def test_block_matrix_keeps_every_rating(spark):
    from mise.plans.ratings import block_matrix, unpivot_matrix

    rows = [("u1", 0, 5), ("u1", 99, 1), ("u1", 100, 4), ("u2", 123456, 5), ("u2", 7, 0)]
    wide = block_matrix(spark.createDataFrame(rows, "user_id string, recipe_id int, rating int"))
    got = {(r.user_id, r.block * 100 + r.recipe_id, r.rating) for r in unpivot_matrix(wide, "user_id", "block").collect()}
    assert got == set(rows[:4])


def test_unpivot_job_returns_every_rated_latest_rating(spark, tiny_root):
    from mise.plans.ratings import latest_ratings_job, unpivot_rating_matrix_job

    rated = latest_ratings_job(spark, tiny_root).where("rating <> 0").select("user_id", "recipe_id", "rating")
    got = unpivot_rating_matrix_job(spark, tiny_root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rated.collect()))
