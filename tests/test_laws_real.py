"""Laws of the corpus hand-off and the keyword clustering on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np

from mise.plans import clusters, corpora
from mise.sources.tables import read_table
from tests.compare import spark_rows


def test_written_corpora_read_back_equal_the_corpora(spark, small_root):
    recipes = corpora.canonical_recipes(read_table(spark, small_root, "recipe_docs"))
    lex = corpora.clean_lexicon(read_table(spark, small_root, "lexicon"))
    back = corpora.written_corpora(spark, small_root)
    again = corpora.written_corpora(spark, small_root)
    assert spark_rows(back) == spark_rows(again)
    for name in corpora.CORPORA:
        want = corpora.corpus(name, recipes, lex).select("recipe_id", "tokens")
        got = back.where(back.corpus == name).select("recipe_id", "tokens")
        assert spark_rows(got) == spark_rows(want)


def test_cluster_assignment_reproduces_the_sweep_cost(spark, small_root):
    sweep = {r.k: r.sse for r in clusters.keyword_cluster_sweep_job(spark, small_root).collect()}
    assert sorted(sweep) == list(range(10, 101, 10))
    vectors = clusters._sample_vectors(spark, small_root)
    x = np.array([r.features.toArray() for r in vectors.orderBy("recipe_id").collect()])
    total = ((x - x.mean(axis=0)) ** 2).sum()
    assert all(0 <= s <= total + 1e-9 for s in sweep.values())
    labels = {r.recipe_id: r.cluster for r in clusters.assign_keyword_clusters_job(spark, small_root).collect()}
    ids = [r.recipe_id for r in vectors.orderBy("recipe_id").collect()]
    lab = np.array([labels[i] for i in ids])
    assert set(lab) <= set(range(100))
    sse = sum(((x[lab == k] - x[lab == k].mean(axis=0)) ** 2).sum() for k in set(lab))
    assert math.isclose(sse, sweep[100], rel_tol=1e-6)
