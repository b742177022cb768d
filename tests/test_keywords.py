"""TF-IDF weights and top keywords on the four-document example."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from mise.plans.keywords import corpus_statistics, term_counts, term_frequencies, tfidf, top_terms


def docs(spark):
    return spark.createDataFrame(
        [(1, ["番茄", "番茄", "起司"]), (2, ["起司", "雞肉"]), (3, ["起司"]), (4, [])],
        "recipe_id long, terms array<string>")


def test_weights_match_the_worked_example(spark):
    got = {(r.recipe_id, r.term): r.weight for r in tfidf(docs(spark)).collect()}
    want = {(1, "番茄"): 0.952661, (1, "起司"): 0.304035, (2, "雞肉"): 0.842926,
            (2, "起司"): 0.538029, (3, "起司"): 1.0}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6


def test_weights_are_unit_length_per_document(spark):
    w = tfidf(docs(spark)).groupBy("recipe_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in w.collect())


def test_counts_and_top_terms(spark):
    tc = {r.term: (r.term_count, r.doc_count)
          for r in term_counts(term_frequencies(docs(spark))).collect()}
    assert tc == {"番茄": (2, 1), "起司": (3, 3), "雞肉": (1, 1)}
    tied = spark.createDataFrame([(1, "b", 0.5), (1, "a", 0.5), (1, "c", 0.7), (1, "d", 0.1)],
                                 "recipe_id long, term string, weight double")
    assert top_terms(tied).first().keywords == ["c", "a", "b"]


def test_corpus_statistics_equal_a_direct_count(spark, small_root):
    from mise.plans.corpora import CORPORA, canonical_recipes, clean_lexicon, corpus
    from mise.plans.keywords import corpus_stats_job, keyword_tokens
    from mise.sources.tables import read_table

    got = {r.corpus: (r.documents, r.vocabulary, r.tokens)
           for r in corpus_stats_job(spark, small_root).collect()}
    recipes = canonical_recipes(read_table(spark, small_root, "recipe_docs"))
    lex = clean_lexicon(read_table(spark, small_root, "lexicon"))
    lists = {n: [r.tokens for r in corpus(n, recipes, lex).collect()] for n in CORPORA}
    lists["keywords"] = [r.terms for r in keyword_tokens(recipes, lex).collect()]
    want = {n: (len(v), len({t for doc in v for t in doc}), sum(len(doc) for doc in v))
            for n, v in lists.items()}
    assert got == want


def test_corpus_statistics_read_the_corpora_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    schema = "corpus string, recipe_id long, tokens array<string>"
    rows = spark.createDataFrame([("a", 1, ["x", "y", "x"]), ("a", 2, []), ("b", 1, [])], schema)
    got = corpus_statistics(rows.mapInPandas(count, schema)).collect()
    assert sorted(map(tuple, got)) == [("a", 2, 2, 3), ("b", 1, 0, 0)]
    assert seen.value == 3
