"""The id coder's round trip, and token files against the tokenizers library."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from mise.llm.id_coder import compress, decompress
from mise.llm.token_files import load_tokenizer, read_token_files, write_token_files


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(0)
    cases = [[], [0], [5] * 10, list(range(1000)), rng.integers(0, 50_000, 5000),
             np.minimum(rng.zipf(1.3, 70_000), 49_407), [49_407] * 100_000, [1, 2, 3] * 30_000]
    for ids in cases:
        assert (decompress(compress(np.array(ids, np.int64))) == np.array(ids, np.int64)).all()
    assert len(compress(np.array([1, 2, 3] * 30_000))) < 9000
    block = bytearray(compress(np.arange(1000)))
    block[100] ^= 1
    with pytest.raises(ValueError):
        decompress(bytes(block))


def test_files_equal_library(spark, tiny_root, scratch):
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", "text")
    odd = [(None, "no id"), (-1, None), (-2, ""), (-3, "a\x1cb 'S it's <|endoftext|> x ́y  \t z\n\nΑΣ ΑΣ. é "),
           (-4, "word " * 30_000), (-5, "a" * 5000), (-5, "a" * 5000)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    write_token_files(docs, f"{scratch}/ids", load_tokenizer())
    got = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/ids").collect()}
    library = Tokenizer.from_str(load_tokenizer())
    library.encode_special_tokens = True
    start = 0
    for row in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0)):
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        found = got[row.doc_id]
        assert found.ids == ids and found.n_tokens == len(ids)
        assert found.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        assert found.start == start or row.doc_id == -5
        start += len(ids)
    write_token_files(docs.limit(0), f"{scratch}/none", load_tokenizer())
    assert read_token_files(spark, f"{scratch}/none").count() == 0
