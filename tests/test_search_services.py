"""Text search, bundles and recommendations for new users against plain versions of their rules.
Recipes, searches and ratings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from mise.plans import fold_in, text_search
from mise.plans.corpora import canonical_recipes, clean_lexicon
from mise.plans.corrections import meant_ingredients
from mise.plans.recommend import REG
from mise.plans.text_search import search
from tests.fixtures import recipe_docs, table


def test_corrections_of_single_edits(spark):
    codes = table(spark, "ingredient_codes", [("高麗菜", "1"), ("番茄", "2"), ("Basil", "3"), ("basil", "3"), ("鹽", "4"), ("x", None)])
    texts = ["『番茄』", "高麗葉", "高菜麗", "高麗", "高麗菜菜", "讚", "basli", "ｂａｓｉｌ!", "番茄炒蛋", "", "。", "番長", "糖" * 4000]
    words = spark.createDataFrame([("番長",)], "entry string")
    got = meant_ingredients(spark.createDataFrame([(t,) for t in texts], "text string"), codes, words).collect()
    assert sorted(map(tuple, got)) == sorted([
        ("『番茄』", "番茄", 0), ("高麗葉", "高麗菜", 1), ("高菜麗", "高麗菜", 1), ("高麗", "高麗菜", 1), ("高麗菜菜", "高麗菜", 1),
        ("basli", "Basil", 1), ("ｂａｓｉｌ!", "Basil", 0)])


def test_text_search_equals_plain_scores(spark):
    rng = random.Random(1)
    words = ["蒜香", "濃湯", "麵包", "甜點", "早餐", "家常", "的"]
    docs = [(k, "".join(rng.choices(words, k=2)), "".join(rng.choices(words, k=rng.randint(0, 6)))) for k in range(1, 60)]
    recipes = canonical_recipes(recipe_docs(spark, [{"recipe_id": str(i), "recipe_name": n, "description": d} for i, n, d in docs]))
    lexicon = clean_lexicon(table(spark, "lexicon", [("dict", w) for w in words] + [("stop", "家常")]))

    def terms(*texts: str) -> list[str]:
        found = [t[i:i + 2] if t[i] != "的" else "的" for t in texts for i in _starts(t)]
        return [w for w in found if len(w) > 1 and w != "家常"]

    def _starts(text: str) -> list[int]:
        at, out = 0, []
        while at < len(text):
            out.append(at)
            at += 1 if text[at] == "的" else 2
        return out

    documents = {i: Counter(terms(n, d)) for i, n, d in docs}
    holders = Counter(w for c in documents.values() for w in c)
    weights = {}
    for i, counts in documents.items():
        raw = {w: n * (math.log((1 + len(docs)) / (1 + holders[w])) + 1) for w, n in counts.items()}
        size = math.sqrt(sum(x * x for x in raw.values()))
        weights[i] = {w: x / size for w, x in raw.items()}
    texts = ["蒜香的濃湯", "濃湯蒜香濃湯!", "早餐", "家常", "hello", ""]
    expected = []
    for text in texts:
        asked = set(terms("".join(c for c in text if c in "".join(words))))
        scores = {i: round(sum(w.get(t, 0) for t in asked), 9) for i, w in weights.items()}
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:5]
        expected += [(text, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    got = search(spark.createDataFrame([(t,) for t in texts], "text string"), recipes, lexicon).collect()
    assert sorted((r.text, r["rank"], r.recipe_id, round(r.score, 9)) for r in got) == sorted(expected)


def test_new_users_get_least_squares_factors(spark, monkeypatch):
    monkeypatch.setattr(fold_in, "BLOCK", 7)
    rng = np.random.default_rng(3)
    factors = rng.normal(size=(40, 10)).astype(np.float32)
    factors[20] = factors[5]
    recipes = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(factors)], "recipe_id int, features array<float>")
    ratings = [(f"u{u}", int(i), int(rng.integers(1, 6))) for u in range(17) for i in rng.choice(40, rng.integers(1, 9), replace=False)]
    ratings += [("twin", i, r) for u, i, r in ratings if u == "u3"]
    users = fold_in.new_user_factors(spark.createDataFrame(ratings, "user_id string, recipe_id int, rating int"), recipes)
    got = {}
    for r in fold_in.best_recipes(users, recipes).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.recipe_id, r.score))
    for user in {u for u, _, _ in ratings}:
        v = np.array([factors[i] for u, i, _ in ratings if u == user], float)
        y = np.array([r for u, _, r in ratings if u == user], float)
        own = np.linalg.solve(v.T @ v + REG * len(y) * np.eye(10), v.T @ y)
        scores = (factors.astype(float) @ own)
        best = sorted(range(40), key=lambda i: (-np.float32(scores[i]), i))[:5]
        assert [i for i, _ in got[user]] == best
        assert [s for _, s in got[user]] == pytest.approx([scores[i] for i in best], rel=1e-5)
    assert got["twin"] == got["u3"]


def test_only_users_without_training_ratings_are_folded_in(spark):
    at = dt.datetime(2026, 1, 1)
    training = spark.createDataFrame([(f"u{k % 5}", k % 7, 1 + k % 5, at) for k in range(40)], "user_id string, recipe_id int, rating int, rated_at timestamp")
    feedback = spark.createDataFrame([("u1", 3, 5, at), ("new", 3, 5, at), ("new", 3, 1, at), ("lost", 99, 5, at)], training.schema)
    got = fold_in.fold_in(training, feedback).collect()
    assert {r.user_id for r in got} == {"new"} and [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    assert fold_in.fold_in(training.limit(0), feedback).count() == 0


def test_text_search_passes_on_only_the_best_of_each_block(spark, monkeypatch):
    """Every search shares a word with every recipe, yet few of the pairs are kept for ranking."""
    rows = [{"recipe_id": str(i), "recipe_name": "蒜香" + "濃湯" * (i % 9), "description": "麵包" * (i % 7)} for i in range(1, 301)]
    lexicon = clean_lexicon(table(spark, "lexicon", [("dict", w) for w in ("蒜香", "濃湯", "麵包")]))
    texts = spark.createDataFrame([("蒜香",), ("蒜香濃湯",), ("麵包蒜香",)], "text string")
    ranked, whole = [], text_search.top_k
    monkeypatch.setattr(text_search, "top_k", lambda rows, *more: ranked.append(rows.count()) or whole(rows, *more))
    once = {tuple(r) for r in search(texts, canonical_recipes(recipe_docs(spark, rows)), lexicon).collect()}
    assert ranked == [15] and len(once) == 15
    monkeypatch.setattr(text_search, "RECIPES", 40)
    monkeypatch.setattr(text_search, "SEARCHES", 2)
    monkeypatch.setattr(text_search, "TERMS", 1)
    small = search(texts, canonical_recipes(recipe_docs(spark, rows)), lexicon).collect()
    assert {(*r[:4], round(r.score, 9)) for r in small} == {(*r[:4], round(r[4], 9)) for r in once}


def test_rare_and_frequent_terms_add_up_alike():
    rng = np.random.default_rng(5)
    table_ = rng.random((90, 60)) * (rng.random((90, 60)) < np.linspace(0, 0.6, 60))
    asked = [rng.choice(70, rng.integers(1, 9), replace=False) for _ in range(50)]
    known = pd.DataFrame({"terms": [np.flatnonzero(row) for row in table_], "weights": [row[row > 0] for row in table_]})
    wide = np.hstack([table_, np.zeros((90, 10))])
    expected = np.array([[row[terms].sum() for row in wide] for terms in asked])
    assert np.allclose(text_search.summed_weights(pd.Series(asked), known), expected, atol=1e-12)
