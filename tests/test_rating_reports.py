"""Reports over ranges of days against brute force on made-up ratings."""

from __future__ import annotations

import datetime as dt
import math
import random

from mise.plans.rating_reports import day_sketches, merge_days, trailing_report

SCHEMA = "user_id string, recipe_id int, rating int, log_day date"


def _report(rows: list[tuple]) -> tuple:
    values = sorted(r[2] for r in rows)
    return (len({r[0] for r in rows}), len(values), *(values[math.ceil(len(values) * q) - 1] for q in (0.1, 0.5, 0.9)))


def test_reports_equal_brute_force(spark):
    rng = random.Random(2)
    start = dt.date(2026, 2, 20)
    rows = [(f"u{rng.randrange(60)}", rng.randrange(3), rng.randint(1, 5), start + dt.timedelta(rng.choice([0, 1, 2, 5, 6, 7, 20])))
            for _ in range(500)] + [("only", 9, 2, dt.date(2026, 5, 1))] * 2
    ratings = spark.createDataFrame(rows, SCHEMA)
    week = {r.day: tuple(r)[1:] for r in trailing_report(day_sketches(ratings)).collect()}
    assert week == {day: _report([r for r in rows if day - dt.timedelta(6) <= r[3] <= day]) for day in {r[3] for r in rows}}
    first = day_sketches(ratings, ["recipe_id"]).where("log_day < '2026-02-25'")
    assert {r.recipe_id: tuple(r)[1:] for r in merge_days(first, ["recipe_id"]).collect()} == {
        k: _report([r for r in rows if r[1] == k and r[3] < dt.date(2026, 2, 25)]) for k in range(3)}


def test_many_users_are_counted_within_two_per_cent(spark):
    """Made-up users who come back on other days."""
    ratings = spark.range(120_000).selectExpr(
        "concat('u', id % 50000) user_id", "1 recipe_id", "4 rating", "date_add(date'2026-01-01', cast(id % 7 as int)) log_day")
    (report,) = merge_days(day_sketches(ratings)).collect()
    assert abs(report.n_users - 50_000) <= 1_000 and report.n_ratings == 120_000


def test_no_ratings(spark):
    assert trailing_report(day_sketches(spark.createDataFrame([], SCHEMA))).count() == 0
