"""File readers: daily rating-log CSV folders and word lists.  The log lines and
words are made up for the test."""

from __future__ import annotations

import os

from mise.plans.ratings import parse_logs
from mise.sources.files import clean_word_list, read_rating_log_csv, read_word_list
from mise.plans.collection import export_csv, read_csv
from mise.session import state_dir
from tests.fixtures import recipe_docs


def test_daily_csv_logs_get_their_day_from_the_file_name(spark, scratch):
    os.makedirs(f"{scratch}/logs/2026")
    with open(f"{scratch}/logs/2026/ratings_2026-03-01.csv", "w", encoding="utf-8") as f:
        f.write("UserID,RecipeID,rating,DateTime\nu1,10,5,2026-03-01 10:00:00\nu2,11,0,2026-03-01 11:00:00\n")
    with open(f"{scratch}/logs/ratings_2026-03-02.csv", "w", encoding="utf-8") as f:
        f.write("UserID,RecipeID,rating,DateTime\nu1,10,1,2026-03-01 23:00:00\nu3,x,5,\n")
    lines = read_rating_log_csv(spark, f"{scratch}/logs")
    assert lines.count() == 4
    good, bad = parse_logs(lines)
    got = sorted((r.user_id, r.recipe_id, r.rating, str(r.log_day)) for r in good.collect())
    assert got == [("u1", 10, 1, "2026-03-02"), ("u1", 10, 5, "2026-03-01")]
    assert bad.count() == 1


def test_word_lists_are_trimmed_and_distinct(spark, scratch):
    path = f"{scratch}/dict.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("番茄\n番茄 \n\n  \n（大）番茄\n起司\n")
    got = sorted(r.entry for r in clean_word_list(read_word_list(spark, path, "dict")).collect())
    assert got == ["番茄", "起司", "（大）番茄"]


def test_csv_keeps_texts_like_the_null_marker(spark, scratch):
    docs = recipe_docs(spark, [{"recipe_id": "1", "description": "\\N", "author": "", "url": None},
                               {"recipe_id": "2", "description": "\\\\x", "author": 'a "b",\nc', "url": "\\"}])
    export_csv(docs, f"{scratch}/csv")
    good, bad = read_csv(spark, f"{scratch}/csv")
    assert bad.count() == 0 and sorted(good.collect()) == sorted(docs.collect())


def test_outputs_continue_when_files_are_added(spark, scratch):
    add = lambda name: spark.range(3).write.parquet(f"{scratch}/in/{name}.parquet")
    add("one")
    first = state_dir(spark, f"{scratch}/in", "x")
    assert state_dir(spark, f"{scratch}/in", "x") == first
    add("two")
    assert state_dir(spark, f"{scratch}/in", "x") == first
    spark.range(4).write.mode("overwrite").parquet(f"{scratch}/in/one.parquet")
    assert state_dir(spark, f"{scratch}/in", "x") != first
