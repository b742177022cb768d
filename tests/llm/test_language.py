"""Backpropagation against finite differences, and held-out accuracy on documents."""

from __future__ import annotations

import numpy as np

from mise.llm.language import Network, UNITS, fit, gradients, identify, language_job


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(3)
    net = Network(*(rng.normal(size=s) * 0.5 for s in ((2, 256, 3 * UNITS), (2, UNITS, 3 * UNITS), (2, UNITS, 3), (3,))))
    windows, labels = rng.integers(97, 100, (4, 6)).astype(np.uint8), np.array([0, 1, 2, 1])
    _, slope = gradients(net, windows, labels)
    for weights, found in zip(net, slope, strict=True):
        for k in rng.choice(np.flatnonzero(np.abs(found.ravel()) > 1e-4), 4):
            flat, step = weights.reshape(-1), 1e-3
            flat[k] += step
            up = gradients(net, windows, labels)[0]
            flat[k] -= 2 * step
            down = gradients(net, windows, labels)[0]
            flat[k] += step
            assert abs((up - down) / (2 * step) - found.ravel()[k]) < 1e-3


def test_held_out_accuracy(spark, small_root):
    rows = (language_job(spark, small_root).join(
        spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "lang"), "doc_id")
        .where("held_out and lang is not null").collect())
    assert np.mean([r.lang_pred == r.lang for r in rows]) >= 0.95


def test_odd_rows(spark, tiny_root):
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet")
    languages, net = fit(docs, sample=20)
    schema = "doc_id long, text string, score string"
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (3, "the and " * 20_000, None),
                                 (None, "a", None), (4, "½ ² ①", None)], schema)
    got = identify(odd, languages, net).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False, True]
    assert all(0 <= r.score <= 1 for r in got)
    assert identify(odd.limit(0), languages, net).count() == 0
    assert {r.lang_pred for r in identify(odd, *fit(docs.limit(0))).collect()} == {"und"}
