"""Exact and near de-duplication against brute-force versions on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from mise.llm import exact_dedup, near_dedup
from mise.llm.exact_dedup import (drop_exact_copies, empty_catalogue, exact_groups, extend, find_slots, look_up,
                                  perfect_hash, register, text_digests)
from mise.llm.near_dedup import drop_near_copies, near_groups

SCHEMA = "doc_id long, text string, lang string, kept string, digest int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, short, blank, null and long ones."""
    rng = random.Random(5)
    vocabulary = [f"Word{i}" for i in range(400)]
    texts = [None, "", "  \t ", "one two", "ONE  two", "one two three four five", "é ü 漢字 z q", "a" * 5000]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([30, 80, 300]))]
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("\n".join(copy))
    rng.shuffle(texts)
    texts += texts[:20]
    return [(i * 7, t, None, "x", 1) for i, t in enumerate(texts)]


def test_exact_groups_equal_brute_force(spark, rows):
    got = {r.doc_id: r for r in exact_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = drop_exact_copies(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "lang", "kept", "digest"]
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(ids) for ids in groups.values())


def test_perfect_hash_gives_each_digest_its_own_slot():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 7, 100, 5000):
        digests = rng.integers(0, 256, (n, 32), np.uint8)
        displacements, slots = perfect_hash(digests)
        assert sorted(slots) == list(range(n))
        assert (find_slots(displacements, digests, n) == slots).all()


def test_unknown_texts_group_among_themselves(spark):
    known = text_digests(spark.createDataFrame([(1, "a"), (5, "a"), (2, "b")], "doc_id long, text string"))
    new = text_digests(spark.createDataFrame([(7, "a"), (8, "c"), (9, "c"), (None, "d")], "doc_id long, text string"))
    got = look_up(new, extend(empty_catalogue(spark), known)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.known) for r in got) == [
        ("7", "5", 2, True), ("8", "9", 2, False), ("9", "9", 2, False), ("None", "None", 1, False)]


def test_deliveries_extend_a_stored_catalogue(spark, scratch, monkeypatch):
    """Made-up deliveries that repeat earlier texts, bring larger ids and outgrow the tables."""
    monkeypatch.setattr(exact_dedup, "KEYS_PER_TABLE", 16)
    rng = random.Random(3)
    schema, everything = "doc_id long, text string", []
    for number, (size, texts) in enumerate([(40, 30), (5, 30), (0, 1), (300, 200), (60, 220)]):
        rows = [(rng.randrange(10**6), f"text {rng.randrange(texts)}") for _ in range(size)] + [(None, None)] * (number == 1)
        everything += rows
        catalogue = register(spark.createDataFrame(rows, schema), scratch, f"day {number}")
        again = register(spark.createDataFrame(rows, schema), scratch, f"day {number}")
        assert again.inputFiles() == catalogue.inputFiles()
        groups: dict[str, list] = {}
        for i, text in everything:
            groups.setdefault(text or "", []).append(i)
        got = exact_groups(spark.createDataFrame(everything, schema), catalogue).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == sorted(
            (str(i), str(max((x for x in ids if x is not None), default=None)), len(ids)) for ids in groups.values() for i in ids)


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_near_groups_equal_brute_force(spark, rows):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    left = drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group.values()))


def test_pairs_of_a_large_group_follow_its_size(spark, monkeypatch):
    """Made-up copies of one text, each with three words changed: only the text itself, which has
    the largest id, is similar enough to link them."""
    rng, text, n = random.Random(2), [f"w{k}" for k in range(150)], 300
    rows = [(n, " ".join(text))]
    for i in range(n):
        changed = set(rng.sample(range(150), 3))
        rows.append((i, " ".join(f"edit{i}" if k in changed else w for k, w in enumerate(text))))
    listed, confirm = [], near_dedup.confirmed_links

    def counted(pairs, profiled):
        listed.append(pairs.count())
        return confirm(pairs, profiled)

    monkeypatch.setattr(near_dedup, "confirmed_links", counted)
    got = near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(listed) < 20 * n


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_groups(empty).count() == near_groups(empty).count() == 0
    twice = spark.createDataFrame([(3, "a b c d e f", None, None, None)] * 2, SCHEMA)
    assert drop_exact_copies(twice).count() == drop_near_copies(twice).count() == 1


def test_rows_with_shared_or_missing_ids_are_judged_by_their_own_text(spark):
    first, second, third = "one two three four five six", "seven eight nine ten eleven", "a b c d e f g h"
    rows = [(1, first), (1, second), (5, first), (None, third), (None, second), (None, third), (1, third)]
    docs = spark.createDataFrame([(i, t, None, "x", 1) for i, t in rows], SCHEMA)
    exact = sorted(((r.doc_id, r.text) for r in drop_exact_copies(docs).collect()), key=str)
    assert exact == sorted([(5, first), (1, second), (1, third)], key=str)
    near = sorted(((r.doc_id, r.text) for r in drop_near_copies(docs).collect()), key=str)
    assert near == sorted([(1, first), (1, second), (1, third)], key=str)


def test_words_that_differ_only_in_pattern_have_their_own_hashes(spark):
    """Made-up words in which two letters alternate by the parity of the place's binary digits."""
    word = "".join("ab"[k.bit_count() % 2] for k in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    got = near_groups(spark.createDataFrame([(1, word, None, None, 1), (2, other, None, None, 1)], SCHEMA))
    assert sorted(r.component_id for r in got.collect()) == [1, 2]
