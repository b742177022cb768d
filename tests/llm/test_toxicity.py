"""The tagger against enumeration, and held-out accuracy on labelled documents."""

from __future__ import annotations

from itertools import product

import numpy as np

from mise.llm.toxicity import drop_toxic, fit, held_out, marginals, score, toxicity_job


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 1, 6, 2])
    scores, transition = rng.normal(size=12), rng.normal(size=(2, 2))
    expected, start = [], 0
    for n in lengths:
        total, toxic = 0.0, np.zeros(n)
        for tags in product((0, 1), repeat=int(n)):
            weight = np.exp(sum(scores[start + k] * t for k, t in enumerate(tags))
                            + sum(transition[a, b] for a, b in zip(tags[:-1], tags[1:], strict=True)))
            total += weight
            toxic += weight * np.array(tags)
        expected += list(toxic / total)
        start += n
    assert np.allclose(marginals(scores, lengths, transition), expected)


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = (toxicity_job(spark, root)
            .join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect())
    right = [r.predicted == r.toxic for r in rows]
    caught = [r.predicted for r in rows if r.toxic == 1]
    assert np.mean(right) >= 0.9 and np.mean(caught) >= 0.8


def test_odd_rows(spark):
    """Made-up words stand in for insults."""
    texts = [f"word{k} and some plain text here {'grumblefoo' if k % 4 == 0 else 'friend'} it is" for k in range(200)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(None, 1), (7, None)],
                                   "doc_id long, toxic int")
    model = fit(docs.where(~held_out()), labels)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "İ!! grumblefoo", "x"), (None, "a", None),
                                 (3, "plain friend text " * 5000, "x")], docs.schema)
    got = score(odd, model).collect()
    assert [r.predicted for r in got] == [0, 0, 1, 0, 0] and all(0 <= r.score <= 1 for r in got)
    assert got[2].spans == [[4, 14]]
    assert score(odd.limit(0), model).count() == 0
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == 150
    assert all(r.score < 1e-9 for r in score(odd, fit(docs, labels.limit(0))).collect())
