"""Encoding against the tiktoken library, and the round trip, on made-up and real texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import tiktoken

import corpus_pipeline
from mise.llm.byte_bpe import Encoder, Merger, decode, encode, load_ranks, merge

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoder_equals_library():
    ranks = load_ranks()
    library, rng = _library(ranks), random.Random(3)
    letters = ["'", "s", "t", "re", "ll", "ve", " ", "  ", "\n", "\t", " ", "　", "a", "B", "é", "漢", "1",
               "½", "٣", "!", "$$", "é", "😀", "\x1c", "​", "the", "ing"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(25))) for _ in range(4000)]
    texts += ["", "a" * 20000, "'" * 50, " " * 3000 + "x", "<|endoftext|>"]
    encoder = Encoder(ranks)
    assert encoder.encode(texts) == [library.encode_ordinary(t) for t in texts]


def test_pieces_merged_side_by_side_equal_pieces_merged_alone():
    """Also with ranks that no training gives, where a longer token comes before its parts."""
    rng = random.Random(5)
    pieces = [bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 20))) for _ in range(2000)]
    tokens = sorted({piece[:rng.randrange(2, 6)] for piece in pieces if len(piece) > 1} - {b"a", b"b", b"c"})
    rng.shuffle(tokens)
    ranks = {token: rank for rank, token in enumerate([b"a", b"b", b"c", *tokens])}
    pieces = [piece for piece in pieces if piece not in ranks]
    sizes = np.array([len(piece) for piece in pieces])
    found, counts = Merger(ranks).merge(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes)
    alone = [merge(piece, ranks) for piece in pieces]
    assert counts.tolist() == [len(some) for some in alone]
    assert found.tolist() == [token for some in alone for token in some]


def test_round_trip_over_documents(spark, tiny_root):
    ranks = load_ranks()
    library = _library(ranks)
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (None, "x y")], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


def test_last_stage_returns_ids_and_the_digest_of_what_they_decode_to(spark, tiny_root):
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet").limit(50)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    library = _library(load_ranks())
    rows = corpus_pipeline.encode_tokens(spark, docs, tiny_root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
