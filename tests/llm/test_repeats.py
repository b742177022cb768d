"""Repeat removal against a dictionary of all windows, on made-up and real texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from mise.llm.repeats import LENGTH, longest_matches, remove_repeats


def test_longest_matches_equal_brute_force():
    rng = random.Random(2)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(30))) for _ in range(12)] + [b"aaaaaaa", b""]
    found, first = longest_matches(texts)
    suffixes = [(k, i, t[i:]) for k, t in enumerate(texts) for i in range(len(t))]
    for k, i, suffix in suffixes:
        longest = 0
        for other, j, text in suffixes:
            if (other, j) != (k, i):
                n = next((n for n, (a, b) in enumerate(zip(suffix, text)) if a != b), min(len(suffix), len(text)))
                longest = max(longest, n)
        assert found[first[k] + i] == longest


@pytest.mark.parametrize("hot", [20_000, 3])
def test_removal_equals_brute_force(spark, tiny_root, hot):
    rng = random.Random(9)
    word = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage, base = word(700), word(3000)
    texts = [word(rng.randrange(900)) + passage[rng.randrange(200):] + word(rng.randrange(900)) for _ in range(15)]
    texts += [base, base, base[:1500] + "X" + base[1501:], None, "", "a" * 1000, "abcdefghij" * 60, "z" * 400, "z" * 401,
              word(450) * 3, passage]
    odd = spark.createDataFrame([(-1 - k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, row int")
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", "text").unionByName(
        odd, allowMissingColumns=True)
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    counts = Counter(t[i:i + LENGTH] for t in raw.values() for i in range(len(t) - LENGTH + 1))
    got = {r.doc_id: r for r in remove_repeats(docs, hot).collect()}
    assert set(got) == set(raw)
    for doc_id, text in raw.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - LENGTH + 1):
            if counts[text[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        assert bytes(got[doc_id].kept) == bytes(np.frombuffer(text, np.uint8)[~gone])
        assert sum(b - a for a, b in got[doc_id].spans) == gone.sum() and got[doc_id].n_bytes == len(text)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark):
    """Cutting pieces out of the texts and removing repeats from them share one shuffle."""
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(600))
    docs = spark.createDataFrame([(k, f"{k}" * 300 + passage + f"{k}" * 200) for k in range(20)], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = remove_repeats(docs)
        assert len(found.collect()) == 20
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"ReusedExchange \[doc_id#\d+L?, text#\d+, row#\d+L?\]", plan)
