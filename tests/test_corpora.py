"""Written corpora: what a line holds, and what comes back.  The tokens are made up."""

from __future__ import annotations

from mise.plans.corpora import read_corpus, write_corpora


def test_lines_begin_with_the_recipe_id_and_are_replaced(spark, scratch):
    rows = [(7, ["番茄", "雞蛋", "番茄"]), (8, ["123", "湯"])]
    for part in (rows + [(9, ["鹽"])], rows):
        df = spark.createDataFrame(part, "recipe_id bigint, tokens array<string>")
        path = write_corpora({"ingredient": df}, scratch)["ingredient"]
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["7 番茄 雞蛋 番茄", "8 123 湯"]
    assert sorted((r.recipe_id, r.tokens) for r in read_corpus(spark, path).collect()) == rows
