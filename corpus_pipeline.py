"""Prepare a text corpus for training, from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes (spark, docs, root) and returns a
DataFrame; every step but the last returns the columns of ``documents``.  ``run`` writes each
step's result as Parquet in the shared folder and hands the next step what it reads back,
so a lost executor costs at most one step's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mise.llm import byte_bpe, decontaminate, exact_dedup, near_dedup, toxicity
from mise.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the toxicity tagger accepts."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with the byte at which each token ends, and the SHA-256 of
    the text that the ids decode to."""
    return byte_bpe.encode(docs, byte_bpe.load_ranks(), check=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = job_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
