"""Importance sampling against a plain version of its formulas, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from mise.llm.importance import importance_ranks


def _grams(text: str | None) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(g.encode()) % 10_000 for g in grams]


def _expected(rows: list[tuple], target: list[tuple]) -> dict:
    s = Counter(b for _, text, *_ in rows for b in _grams(text)[1])
    t = Counter(b for _, text in target for b in _grams(text)[1])
    whole, aim = s.total() + 10_000, t.total() + 10_000
    out, eligible = {}, []
    for doc_id, text, *_ in rows:
        words, grams = _grams(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * whole / ((s[b] + 1) * aim))) for b in grams]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(grams), weight, score, None]
        if words >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1):
        out[doc_id][3] = rank
    return out


def test_ranks_equal_the_plain_version(spark):
    rng = random.Random(3)
    letters = ["Word", "naïve", "漢字", "x1", "İz", "B", "token", "a-b", "it's", "tail"]
    rows = [(1, None, "x"), (2, "", "x"), (3, " ;-) \n", "x"), (4, "one", "x"), (5, "\x00A\x7fb\x85c", "x"),
            (6, "long" * 9000, "x"), (7, "again and again " * 4000, "x")]
    rows += [(k, rng.choice([" ", ", ", "\n"]).join(rng.choices(letters, k=rng.randint(15, 60))), "x")
             for k in range(8, 120)]
    target = [(1, "token tail naïve token tail"), (2, None), (1, "漢字 漢字")]
    got = importance_ranks(spark.createDataFrame(rows, "doc_id long, text string, score string"),
                           spark.createDataFrame(target, "item_id long, text string")).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got} == _expected(rows, target)


def test_target_like_documents_are_drawn_more_often(spark):
    rows = [(k, ("alpha beta gamma " if k % 4 == 0 else "delta epsilon zeta ") * 10) for k in range(400)]
    target = [(1, "alpha beta gamma " * 5000)]
    drawn = importance_ranks(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(target, "item_id long, text string")).where("rank is not null")
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 100 and sum(k % 4 == 0 for k in ids) > 90


def test_odd_tables(spark):
    schema = "doc_id long, text string, weight string"
    target = spark.createDataFrame([], "item_id long, text string")
    assert importance_ranks(spark.createDataFrame([], schema), target).count() == 0
    rows = [(None, "a b " * 20, None), (5, "a b " * 20, None), (5, "a b " * 20, None), (5, "other", None)]
    got = importance_ranks(spark.createDataFrame(rows, schema), target).collect()
    assert sorted((str(r.doc_id), r.n_features) for r in got) == [("5", 1), ("5", 79), ("5", 79), ("None", 79)]
