"""Largest inner products against a full comparison, on small made-up vectors."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from mise.llm import top_k
from mise.llm.top_k import top_products, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def _expected(rows: list[tuple], k: int = 20) -> list[tuple]:
    whole = {}
    for vec_id, vector, *_ in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            floats = [max(-2 ** 24, min(2 ** 24, math.floor(64 * float(np.float32(x))))) for x in vector]
            whole[vec_id] = max(whole.get(vec_id, []), floats)
    out = []
    for q in whole:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def _found(spark, rows: list[tuple], k: int = 20) -> list[tuple]:
    vectors = whole_vectors(spark.createDataFrame(rows, SCHEMA))
    return sorted(map(tuple, top_products(vectors, vectors.where("vec_id % 20 = 0"), k).collect()))


@pytest.mark.parametrize("lengths", ["equal", "spread"])
def test_results_equal_a_full_comparison(spark, monkeypatch, lengths):
    for name, value in (("BLOCK", 64), ("QUERY_BLOCK", 16), ("STRIP", 16)):
        monkeypatch.setattr(top_k, name, value)
    rng = np.random.default_rng(4)
    values = rng.normal(size=(700, 12)) * np.geomspace(1, 0.05, 12)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    if lengths == "spread":
        values *= rng.exponential(size=(700, 1))
    values[100:330] = values[100]  # one popular vector: many ties
    rows = [(int(i) - 300, v.tolist(), "x") for i, v in enumerate(values)]
    assert _found(spark, rows) == _expected(rows)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0], None), (1, None, None), (2, [1.0, None], None), (3, [float("nan"), 1.0], None),
            (4, [float("inf")], None), (5, [], None), (6, [0.5], None), (7, [0.5, -0.01, 3.0], None),
            (None, [9.0, 9.0], None), (8, [1.0, 1.0], None), (8, [2.0, 0.0], None), (8, [2.0, 0.0], None),
            (20, [1e30, 0.0], None), (40, [0.0, 0.0], None), (-20, [-1.0, -1.0], None)]
    assert _found(spark, rows, 4) == _expected(rows, 4)
    assert _found(spark, []) == []
    assert _found(spark, [(20, [1.0], None)]) == []


def test_bounds_leave_out_short_candidates():
    """Candidates whose length cannot reach the weakest result are never scored."""
    search = top_k.Search(np.array([0]), np.array([[10, 0]]), np.array([-np.inf]), np.eye(2), 1)
    seen = Counter()
    keep = search._keep
    search._keep = lambda rows, ids, vectors: (seen.update(ids.tolist()), keep(rows, ids, vectors))
    search.add(np.array([1, 2]), np.array([[9, 1], [0, 9]]))
    search.add(np.array([3]), np.array([[5, 5]]))
    assert seen == {1: 1, 2: 1} and search.results()[1].tolist() == [1]
