"""Token alignment against a plain version on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mise.llm import alignment
from mise.llm.alignment import Tokens, align_tokens, fragment, load_vocabularies


def _spans(lengths: list[int]) -> list[tuple[int, int]]:
    ends = np.cumsum(lengths).tolist()
    return list(zip([0, *ends], ends))


def _groups(a: list[tuple], b: list[tuple]) -> str:
    """Groups of (id, start, end) tokens."""
    common = sorted({e for _, _, e in a} & {e for _, _, e in b})
    out = []
    for low, high in zip([0, *common], common):
        sides = [",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)]
        out.append("|".join(sides))
    return ";".join(out)


def _expected(rows: list[tuple]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.FILE_A))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, alignment.FILE_B))
    names = {i: w for w, i in first.get_vocab().items()}
    out, links, counts = [], [], Counter()
    for doc_id, text, *_ in rows:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(pieces) != (" " + text).encode():
            out.append((doc_id, 0, 0, 0, ""))
            links.append([])
            continue
        a = [(i, s, e) for i, (s, e) in zip(a, _spans([len(names[i]) for i in a]))]
        b = [(i, s, e) for i, (s, e) in zip(b, _spans([len(p) for p in pieces]))]
        near, j = [], 0
        for x, s, e in a:
            while b[j][2] <= s:
                j += 1
            k = j
            while k < len(b) and b[k][1] < e:
                near.append((x, b[k][0]))
                k += 1
        links.append(near)
        counts.update(near)
        groups = _groups(a, b) if len(a) < 3000 else None
        out.append((doc_id, len(a), len(b), None if groups is None else groups.count(";") + 1, groups))
    most: dict[int, int] = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    return [(*row, len(near), sum(counts[p] == most[p[1]] for p in near), sum(counts[p] for p in near))
            for row, near in zip(out, links)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    parts = ["naïve", "words", "漢字仮名", "x=1;", "don't", "  ", "\n\n", "\t", "🙂", "ünïcödé", "<|endoftext|>", "</s>", "aaaaaaa",
             "12345", " ", "é", "\x1c"]
    texts = [None, "", " ", "  ", "a", "a ", " a", "\n", "a\n  b \n c", "a▁b", "<0x41>", "x" * 900, "漢" * 700]
    texts += [rng.choice([" ", "", "  "]).join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    texts += [" ".join(rng.choices(parts, k=900)) for _ in range(3)] + ["bad ▁ " * 500]
    return [(k, t, "x") for k, t in enumerate(texts + texts[:30])]


@pytest.mark.parametrize("chunk", [64 << 10, 200])
def test_alignment_equals_the_plain_version(spark, rows, monkeypatch, chunk):
    """A small chunk size sends most texts through byte ranges and their tree."""
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string")
    got = {r.doc_id: r for r in align_tokens(docs, *load_vocabularies()).collect()}
    assert len(got) == len(rows)
    for doc_id, n_a, n_b, n_groups, groups, n_links, n_best, count_sum in _expected(rows):
        r = got[doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, n_links, n_best, count_sum), rows[doc_id]
        if groups is not None:
            assert (r.n_groups, r.groups) == (n_groups, groups)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, None)], "doc_id long, text string")
    plain = align_tokens(docs, *load_vocabularies()).collect()
    hashed = align_tokens(docs, *load_vocabularies(), digests=True).collect()
    assert sorted(r.groups_sha256 for r in hashed) == sorted(
        sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in plain)
    assert align_tokens(docs.limit(0), *load_vocabularies()).count() == 0


def test_fragments_join_in_any_order():
    """Random tokens, cut at random bytes, give the same groups however the parts are joined."""
    rng = np.random.default_rng(0)
    for _ in range(60):
        n = int(rng.integers(2, 60))
        sides = [np.unique(np.append(rng.integers(1, n + 1, n // 2), n)) for _ in "ab"]
        a, b = (rng.integers(0, 9, len(ends)) for ends in sides)
        tokens = Tokens(a, sides[0], b, sides[1])
        whole = fragment(tokens, n).whole()
        cuts = np.unique(np.concatenate([[0, n], rng.integers(0, n, 5)])).tolist()
        parts = []
        for start, end in zip(cuts, cuts[1:]):
            inside = tokens.between(start, end)
            parts.append(fragment(inside._replace(a_ends=inside.a_ends - start, b_ends=inside.b_ends - start), end - start))
        while len(parts) > 1:
            k = int(rng.integers(len(parts) - 1))
            parts[k:k + 2] = [parts[k].join(parts[k + 1])]
        joined = parts[0].whole()
        assert joined.text == whole.text and joined.links.tolist() == whole.links.tolist()
        assert (joined.n, joined.n_a, joined.n_b) == (whole.n, len(a), len(b))
