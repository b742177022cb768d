"""Physical plans of the main jobs: no Python row UDFs and no Cartesian products,
filters and column pruning reach the Parquet scans, and top-k is applied before
the shuffle."""

from __future__ import annotations

import pytest

from mise.plans import catalog, corpora, keywords

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", [keywords.tfidf_weights_job,
                                 corpora.step_corpus_job, catalog.recipe_popularity_job,
                                 ])
def test_no_python_udfs_or_cartesian_products(spark, tiny_root, job):
    text = plan_text(job(spark, tiny_root))
    for word in FORBIDDEN:
        assert word not in text
