"""The whole pipeline on small made-up documents, some with shared or missing ids."""

from __future__ import annotations

import random
from hashlib import sha256

import corpus_pipeline


def test_each_distinct_clean_text_stays_once(spark, scratch):
    rng = random.Random(8)
    words = [f"word{k}" for k in range(300)]

    def text(extra: str = "") -> str:
        return " ".join(rng.choices(words, k=40)) + extra

    clean = [text() for _ in range(60)]
    toxic = [text(" vilemark vilemark") for _ in range(30)]  # a made-up word that only toxic texts have
    item = text()
    rows = [(k, t) for k, t in enumerate(clean + toxic)]
    labels = [(k, 0, int(k >= len(clean))) for k in range(len(rows))]
    rows += [(900, clean[0]), (901, clean[1].replace("word1 ", "word2 ")), (902, f"{text()} {item} {text()}")]
    rows += [(None, clean[2]), (None, other := text()), (5, another := text()), (None, text(" vilemark vilemark vilemark"))]
    spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = [r.decoded_sha256 for r in corpus_pipeline.run(spark, scratch).collect()]
    assert sorted(kept) == sorted(sha256(t.encode()).hexdigest() for t in [*clean, other, another])
