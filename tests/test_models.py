"""Model properties: K-means cost law, ALS quality and reload, neighbour search,
word-vector minimum count and the exact seeded sample."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.linalg import Vectors
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from mise.operators import skip_gram
from mise.plans import clusters, embeddings, recommend
from mise.plans.keywords import sample_exact


def test_kmeans_cost_equals_cost_from_assignments(spark):
    rng = random.Random(3)
    centres = [(0, 0), (10, 10), (0, 10)]
    pts = [(i, Vectors.dense([c[0] + rng.gauss(0, 1), c[1] + rng.gauss(0, 1)]))
           for i, c in enumerate(centres * 40)]
    pts += [(1000, Vectors.dense([5.0, 5.0])), (1001, Vectors.dense([5.0, 5.0]))]
    vec = spark.createDataFrame(pts, ["recipe_id", "features"])
    model = clusters.fit(vec, 3)
    assigned = model.transform(vec).select("recipe_id", "features", "cluster").collect()
    x = np.array([r.features.toArray() for r in assigned])
    lab = np.array([r.cluster for r in assigned])
    sse = sum(((x[lab == k] - x[lab == k].mean(axis=0)) ** 2).sum() for k in set(lab))
    assert math.isclose(sse, model.summary.trainingCost, rel_tol=1e-6)
    total = ((x - x.mean(axis=0)) ** 2).sum()
    assert 0 <= model.summary.trainingCost <= total
    by_id = {r.recipe_id: r.cluster for r in assigned}
    assert by_id[1000] == by_id[1001]
    sweep = dict(clusters.sweep(vec, ks=(2, 3)))
    assert sweep[3] <= sweep[2]


def test_als_beats_the_mean_and_reloads(spark, scratch):
    rng = random.Random(5)
    rows = []
    for u in range(40):
        likes_even = u % 2 == 0
        for item in range(30):
            if rng.random() < 0.6:
                good = (item % 2 == 0) == likes_even
                rows.append((f"user{u}", item, 5 if good else 1))
    lat = spark.createDataFrame(rows, "user_id string, recipe_id int, rating int")
    idx = spark.createDataFrame([(f"user{u}", u) for u in range(40)], "user_id string, user_index int")
    model, data = recommend.train(lat, idx, f"{scratch}/model", f"{scratch}/index")
    pred = model.transform(data)
    rmse = math.sqrt(pred.select(F.avg((F.col("rating") - F.col("prediction")) ** 2)).first()[0])
    mean = data.select(F.avg("rating")).first()[0]
    base = math.sqrt(data.select(F.avg((F.col("rating") - F.lit(mean)) ** 2)).first()[0])
    assert rmse < base
    again = ALSModel.load(f"{scratch}/model").transform(data).select("user_index", "recipe_id",
                                                                     F.col("prediction").alias("p2"))
    joined = pred.join(again, ["user_index", "recipe_id"]).collect()
    assert all(math.isclose(r.prediction, r.p2, rel_tol=1e-6) for r in joined)
    top = recommend.top_k_sorted(model.recommendForAllUsers(5)).collect()
    by_user = {}
    for r in top:
        by_user.setdefault(r.user_index, []).append((r.rank, r.score))
    for ranks in by_user.values():
        scores = [s for _, s in sorted(ranks)]
        assert scores == sorted(scores, reverse=True)


def test_nearest_words_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    words = [f"w{i:02d}" for i in range(30)]
    vecs = rng.normal(size=(30, embeddings.DIM))
    vecs[5] = vecs[4]                       # a tie: two identical vectors
    table = spark.createDataFrame([(w, [float(x) for x in v]) for w, v in zip(words, vecs)],
                                  "word string, vector array<float>")
    got = embeddings.nearest_words(table.select("word"), table).collect()
    v32 = vecs.astype(np.float32).astype(np.float64)
    unit = v32 / np.linalg.norm(v32, axis=1, keepdims=True)
    for q in ["w00", "w04", "w17"]:
        qi = words.index(q)
        sims = unit @ unit[qi]
        order = sorted((j for j in range(30) if j != qi), key=lambda j: (-sims[j], words[j]))[:10]
        mine = sorted((r for r in got if r.word == q), key=lambda r: r.rank)
        assert [r.neighbor for r in mine] == [words[j] for j in order]
        for r, j in zip(mine, order):
            assert math.isclose(r.similarity, sims[j], rel_tol=1e-6, abs_tol=1e-9)


def test_nearest_words_over_many_blocks_and_buckets(spark, monkeypatch):
    """Small blocks change nothing in the exact search; buckets keep nine tenths of it."""
    rng = np.random.default_rng(12)
    table = spark.createDataFrame([(f"w{i:04d}", v.tolist()) for i, v in enumerate(rng.normal(size=(2000, embeddings.DIM)))],
                                  "word string, vector array<float>").cache()
    whole = {(r.word, r["rank"], r.neighbor) for r in embeddings.nearest_words(table, table).collect()}
    monkeypatch.setattr(embeddings, "BLOCK_WORDS", 700)
    assert {(r.word, r["rank"], r.neighbor) for r in embeddings.nearest_words(table, table).collect()} == whole
    monkeypatch.setattr(embeddings, "BUCKET_WORDS", 250)
    near = embeddings.approx_nearest_words(table).collect()
    exact = {(word, neighbor) for word, _, neighbor in whole}
    assert len(exact) == len(near) == 20000
    assert len(exact & {(r.word, r.neighbor) for r in near}) >= 0.9 * len(exact)


def test_word_vectors_keep_exactly_words_seen_ten_times(spark, scratch):
    rng = random.Random(2)
    common = ["番茄", "蛋", "起司", "雞肉"]
    sentences = [[rng.choice(common) for _ in range(6)] for _ in range(30)]
    sentences[0] += ["稀有"] * 9
    corpus = spark.createDataFrame([(i, s) for i, s in enumerate(sentences)],
                                   "recipe_id long, tokens array<string>")
    vec = embeddings.train_corpus(corpus, f"{scratch}/w2v").collect()
    assert sorted(r.word for r in vec) == sorted(common)
    counts = {w: sum(s.count(w) for s in sentences) for w in common}
    assert all(r["count"] == counts[r.word] and len(r.vector) == embeddings.DIM for r in vec)
    assert all(all(math.isfinite(x) for x in r.vector) for r in vec)


def test_training_is_divided_alike_at_every_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(embeddings, "EPOCHS", 1)
    parts = set()
    for size in (20, 8000):
        corpus = spark.range(size).selectExpr("id as recipe_id", "split('番茄 蛋 起司 雞肉 番茄 蛋 起司 雞肉', ' ') as tokens")
        embeddings.train_corpus(corpus, f"{scratch}/parts{size}")
        parts.add(Word2VecModel.load(f"{scratch}/parts{size}").getNumPartitions())
    assert parts == {embeddings.PARTITIONS}


def test_counted_pairs_equal_brute_force(spark):
    """Rare words leave the sentences first; nearer words weigh more; repeated text adds up."""
    rng = random.Random(4)
    sentences = [[rng.choice("abcdex") for _ in range(rng.randrange(9))] for _ in range(50)] * 3 + [None, []]
    words, expected = list("abcde"), {}
    for sentence in sentences:
        kept = [words.index(w) for w in sentence or [] if w in words]
        for i, a in enumerate(kept):
            for j in range(max(0, i - 3), min(len(kept), i + 4)):
                if i != j:
                    expected[a, kept[j]] = expected.get((a, kept[j]), 0) + (4 - abs(i - j)) / 3
    table = spark.createDataFrame([(s,) for s in sentences], "tokens array<string>")
    got = {(r.near, r.word): r.weight for r in skip_gram.count_pairs(table, words, 3).collect()}
    assert got == pytest.approx(expected)


def test_an_epoch_does_not_grow_with_repeated_text(spark):
    """An epoch goes through different pairs of words, however often they occur."""
    text = spark.createDataFrame([("番茄 蛋 起司 雞肉 番茄 蛋".split(),)], "tokens array<string>")
    paths = skip_gram.huffman_paths([2, 2, 1, 1])
    sizes = {sum(len(r.block) for r in skip_gram._cells(skip_gram.count_pairs(
        text.crossJoin(spark.range(times)), ["番茄", "蛋", "起司", "雞肉"], 3), paths, 2).collect()) for times in (1, 3000)}
    assert len(sizes) == 1 and sizes.pop() > 0


def test_word_vectors_learn_and_are_saved(spark, scratch):
    """Words used alike get like vectors; a second run gives the same ones, as does the model."""
    rng = random.Random(6)
    groups = ["abcd", "efgh"]
    corpus = spark.createDataFrame([(i, [rng.choice(groups[i % 2]) for _ in range(8)]) for i in range(200)],
                                   "recipe_id long, tokens array<string>")
    one, two = ({r.word: r.vector for r in embeddings.train_corpus(corpus, f"{scratch}/twice").collect()} for _ in range(2))
    saved = Word2VecModel.load(f"{scratch}/twice")
    assert one == two == {r.word: r.vector.toArray().tolist() for r in saved.getVectors().collect()}
    assert (saved.getMaxIter(), saved.getMinCount(), saved.getVectorSize()) == (100, 10, 20)
    unit = {w: np.array(v) / np.linalg.norm(v) for w, v in one.items()}
    for group, other in (groups, groups[::-1]):
        for w in group:
            assert min(unit[w] @ unit[x] for x in group) > max(unit[w] @ unit[x] for x in other)


def test_exact_sample(spark):
    rows = spark.createDataFrame([(i, ["k"]) for i in range(500)], "recipe_id long, keywords array<string>")
    a = [r.recipe_id for r in sample_exact(rows, 120, 1).collect()]
    b = [r.recipe_id for r in sample_exact(rows.repartition(7), 120, 1).collect()]
    c = [r.recipe_id for r in sample_exact(rows, 120, 2).collect()]
    assert len(a) == len(set(a)) == 120 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert sample_exact(rows, 2000, 1).count() == 500


@pytest.mark.parametrize("blocks", [1, 2, 10])
def test_tied_recipes_come_lowest_id_first(spark, blocks):
    """Forty recipes with the same ratings from everyone tie; the five lowest ids win."""
    rows = [(f"user{u}", item, 5) for u in range(6) for item in range(40)]
    lat = spark.createDataFrame(rows, "user_id string, recipe_id int, rating int")
    idx = spark.createDataFrame([(f"user{u}", u) for u in range(6)], "user_id string, user_index int")
    model, _ = recommend.fit(lat, idx, blocks)
    top = recommend.top_k_sorted(recommend.settle_ties(model.recommendForAllUsers(5), model)).collect()
    assert sorted((r.user_index, r["rank"], r.recipe_id) for r in top) == [
        (u, k + 1, k) for u in range(6) for k in range(5)]


def test_evaluation_holds_out_each_users_newest_rating(spark):
    rng = random.Random(8)
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    rows = [(f"u{u}", item, 5 if item % 2 == u % 2 else 1, day(rng.randint(0, 20)))
            for u in range(30) for item in range(20) if rng.random() < 0.7]
    rows += [("once", 3, 5, day(1)), ("u1", 999, 5, day(99))]
    lat = spark.createDataFrame(rows, "user_id string, recipe_id int, rating int, rated_at timestamp")
    got = {r.split: r for r in recommend.evaluate(lat).collect()}
    assert (got["train"].pairs, got["test"].pairs) == (len(rows) - 30, 29)
    assert got["train"].rmse < got["train"].mean_rmse and math.isfinite(got["test"].rmse)
    empty = {tuple(r) for r in recommend.evaluate(lat.where("false")).collect()}
    assert empty == {("train", 0, None, None), ("test", 0, None, None)}


def test_history_takes_only_new_log_days(spark, scratch):
    def ratings(days):
        return spark.createDataFrame(
            [("u", d, 5, dt.datetime(2026, 1, d), dt.date(2026, 1, d)) for d in days],
            "user_id string, recipe_id int, rating int, rated_at timestamp, log_day date")

    path = f"{scratch}/history"
    recommend.append_days(spark, path, ratings([1, 2]))
    before = set(glob.glob(f"{path}/log_day=*/*.parquet"))
    recommend.append_days(spark, path, ratings([1, 2, 3]))
    after = set(glob.glob(f"{path}/log_day=*/*.parquet"))
    assert before < after and spark.read.parquet(path).count() == 3


def test_recommendations_equal_the_scores_of_all_recipes(spark, monkeypatch):
    """Neither blocks nor passing over recipes with short factors loses one of the best."""
    rng = np.random.default_rng(8)
    users = rng.normal(0.4, 1, (60, 10)).astype(np.float32)
    recipes = (rng.normal(0.4, 1, (300, 10)) * rng.random((300, 1))).astype(np.float32)
    users[7], recipes[200:220] = 0, recipes[3]
    monkeypatch.setattr(recommend, "FIRST_LOOK", 12)
    monkeypatch.setattr(recommend, "USERS_AT_ONCE", 9)
    got = recommend.best_recipes(
        spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(users)], "user_index int, features array<float>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(recipes)], "recipe_id int, features array<float>"), 5, 70)
    expected = []
    for u, own in enumerate(users):
        scores = sum(own[k] * recipes[:, k] for k in range(10))
        expected += [(u, n, i) for n, i in enumerate(sorted(range(300), key=lambda i: (-scores[i], i))[:5], 1)]
    assert sorted((r.user_index, r["rank"], r.recipe_id) for r in got.collect()) == expected
