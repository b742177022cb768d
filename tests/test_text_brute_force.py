"""Text jobs on the sf0.01 tables against plain-Python versions of the same rules."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mise.functions.numerals import read_number
from mise.plans import corpora, keywords
from mise.sources.tables import read_table
from tests.test_text import forward_longest

DIGITS = "零一二三四五六七八九"


def full(n: int) -> str:
    """Reading of 0..9999 as it appears after a larger place (10 reads 一十)."""
    if n < 10:
        return DIGITS[n]
    for size, word in ((1000, "千"), (100, "百"), (10, "十")):
        if n >= size:
            head, rest = divmod(n, size)
            if rest == 0:
                return DIGITS[head] + word
            return DIGITS[head] + word + ("零" if rest < size // 10 else "") + full(rest)
    raise ValueError(n)


def reading(n: int) -> str:
    """Chinese reading of 0..9999, written recursively (an independent formulation)."""
    if 10 <= n < 20:
        return "十" + (DIGITS[n - 10] if n > 10 else "")
    return full(n)


def test_every_reading_up_to_9999(spark):
    got = {r.id: r.r for r in spark.range(10000).select(
        "id", read_number(F.col("id").cast("string")).alias("r")).collect()}
    bad = {n: (got[n], reading(n)) for n in range(10000) if got[n] != reading(n)}
    assert not bad, list(bad.items())[:10]


def is_word(ch: str) -> bool:
    return ch == "_" or unicodedata.category(ch)[0] in "LN"


def width(s: str) -> str:
    return "".join(" " if c == "　" else chr(ord(c) - 0xFEE0) if 0xFF01 <= ord(c) <= 0xFF5E else c
                   for c in s)


def spell(s: str) -> str:
    def one(m):
        run = m.group(0)
        if len(run) <= 4 and (run == "0" or not run.startswith("0")):
            return reading(int(run))
        return "".join(DIGITS[int(d)] for d in run)
    return re.sub(r"[0-9]+", one, s)


def chain(s: str, words: set[str], stops: set[str], step: bool) -> list[str]:
    s = width(s)
    if step:
        s = re.sub(r"^[0-9. ]+", "", s)
    s = re.sub(r"\(.*\)", "", s, flags=re.S)
    s = spell(s)
    s = "".join(c for c in s if is_word(c) and not ("a" <= c.lower() <= "z" and c.isascii()))
    return [t for t in forward_longest(s, words) if t not in stops]


@pytest.fixture(scope="module")
def real(spark, small_root):
    docs = read_table(spark, small_root, "recipe_docs")
    lex = corpora.clean_lexicon(read_table(spark, small_root, "lexicon")).collect()
    words = {r.entry for r in lex if r.list_name == "dict"}
    stops = {r.entry for r in lex if r.list_name == "stop"}
    recipes = {r.recipe_id: r for r in corpora.canonical_recipes(docs).collect()}
    return recipes, words, stops


def test_segment_text_on_real_descriptions(spark, small_root, real):
    recipes, words, _ = real
    got = {r.recipe_id: r.tokens for r in corpora.segment_text_job(spark, small_root).collect()}
    for rid, rec in recipes.items():
        cleaned = "".join(c for c in (rec.description or "") if is_word(c)
                          and not (c.isascii() and c.isalnum()))
        assert got[rid] == forward_longest(cleaned, words), rid


def test_step_and_description_corpora_on_real_rows(spark, small_root, real):
    recipes, words, stops = real
    steps = {r.recipe_id: r.tokens for r in corpora.step_corpus_job(spark, small_root).collect()}
    descs = {r.recipe_id: r.tokens for r in corpora.description_corpus_job(spark, small_root).collect()}
    for rid, rec in recipes.items():
        want_steps = [t for s in (rec.cooking_steps or []) for t in chain(s, words, stops, True)]
        want_desc = chain(rec.description or "", words, stops, False)
        assert steps.get(rid, []) == want_steps, rid
        assert descs.get(rid, []) == want_desc, rid


def test_tfidf_on_real_rows(spark, small_root, real):
    recipes, words, stops = real
    docs = {}
    for rid, rec in recipes.items():
        cleaned = "".join(c for c in (rec.description or "") if is_word(c)
                          and not (c.isascii() and c.isalnum()))
        terms = [t.lower() for t in forward_longest(cleaned, words) if t not in stops]
        docs[rid] = Counter(t for t in terms if len(t) >= 2)
    n = len(docs)
    df = Counter(t for c in docs.values() for t in c)
    got = {(r.recipe_id, r.term): r.weight for r in keywords.tfidf_weights_job(spark, small_root).collect()}
    want = {}
    for rid, c in docs.items():
        raw = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        want.update({(rid, t): v / norm for t, v in raw.items()})
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)
