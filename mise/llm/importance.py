"""Sampling of documents that resemble a target text collection.

Texts become counts of hashed word n-grams.  A bucket's gain is the log ratio of its share
in the target to its share in the corpus, a document's weight is its features' mean gain, and
random noise that follows from the document's id turns the weights into a sample without
replacement: the documents with the highest sums are drawn.

N-grams come straight out of a scan.  Runs of other bytes than letters, digits and those of
non-ASCII characters become single spaces, A-Z becomes lower case, and a pattern that may
only start and end at a space is matched at every word, overlaps included.

Each text is scanned once.  Its buckets are stored, two bytes each, for the pass that weighs
them when all counts are known.  Counts are added up by bucket, so the driver holds one number
per bucket and never more.

Null, empty and word-free texts have no features and the weight 0.  Rows that share an id have
the same noise and are ranked by their weights; rows without an id come last among equals.  An
empty table gives an empty result, an empty target the gains of its absence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.blocks import text_blocks
from mise.operators.indexing import dense_positions
from mise.sources.store import checkpointed

WORDS, BUCKETS = 2, 10_000  # longest n-gram; buckets fit in two bytes
LEAST_WORDS, SHARE, SEED = 20, 25, 7  # share in per cent

_PLAIN = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
_GRAMS = [regex.compile(rb" \K[^ ]+(?: [^ ]+){%d}(?![^ ])" % n) for n in range(WORDS)]  # \K: the match starts here


def buckets(text: str) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its n-grams."""
    plain = b" ".join([b"", *text.encode().translate(_PLAIN).split()])
    found = [np.fromiter((crc32(m[0]) for m in grams.finditer(plain, overlapped=True)), np.uint32)
             for grams in _GRAMS]
    return len(found[0]), (np.concatenate(found) % BUCKETS).astype("<u2")


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        words, found = zip(*map(buckets, texts.to_pylist()), strict=True)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(words, pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())],
            names=["doc_id", "n_words", "features"])


def text_features(texts: DataFrame, key: str = "doc_id") -> DataFrame:
    """doc_id, n_words and features (buckets as two-byte numbers) of every row."""
    return checkpointed(texts.select(key, "text").mapInArrow(_features, "doc_id long, n_words long, features binary"))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for value in batch.column("features"):
            counts += np.bincount(np.frombuffer(value.as_buffer(), "<u2"), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def bucket_counts(features: DataFrame) -> np.ndarray:
    """Occurrences of each bucket in the whole table."""
    counts = np.zeros(BUCKETS, np.int64)
    rows = (features.select("features").mapInArrow(_counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))
    for row in rows.collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    whole, aim = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * aim)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weigh(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the mean gain, rounded down) of every row."""
    shared = features.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(v.as_buffer(), "<u2") for v in batch.column("features")]
            sizes = [len(f) for f in found]
            weights = [int(shared.value[f].sum()) // max(1, n) for f, n in zip(found, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ["doc_id", "n_words"]), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def importance_ranks(docs: DataFrame, target: DataFrame, key: str = "item_id", share: int = SHARE,
                     seed: int = SEED) -> DataFrame:
    """doc_id, n_features, weight, score and rank for every row of ``docs``.

    ``share`` per cent of the documents with at least 20 words are drawn and ranked from 1;
    the others have no rank.  ``key`` is the id column of ``target``.
    """
    features = text_features(docs)
    gain = gains(bucket_counts(features), bucket_counts(text_features(target, key)))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                     256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = weigh(features, gain).select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                          (F.col("n_words") >= LEAST_WORDS).alias("eligible"))
    placed = dense_positions(scored, [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")])
    drawn = placed.where("eligible").count() * share // 100
    rank = F.when(F.col("eligible") & (F.col("position") < drawn), F.col("position") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Draw documents that resemble the texts of the ``benchmark`` table."""
    return importance_ranks(spark.read.parquet(f"{root}/documents.parquet"),
                            spark.read.parquet(f"{root}/benchmark.parquet"))
