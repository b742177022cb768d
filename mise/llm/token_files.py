"""Token ids of a corpus in compressed files, in ascending order of document id.

Texts are tokenised with a tokenizer file of the ``tokenizers`` library, an end id follows
each document, and runs of documents become blocks of about a million ids (see
``id_coder``).  The files are Parquet tables with one block per row, so Spark splits,
retries and commits them; each row also lists its documents and their numbers of ids.

Words are tokenised once and remembered, which gives the same ids because the tokenizer
never joins text across white space.

Null and empty texts consist of the end id alone.  Rows that share an id stay next to each
other, rows without an id come first.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mise.llm.blocks import text_blocks
from mise.llm.id_coder import compress, decompress
from mise.session import output_dir

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
BLOCK_IDS = 1 << 20
CACHED_WORDS = 400_000
BLOCKS = "part int, number int, doc_ids array<long>, lengths array<int>, n_ids long, block binary"


class WordTokenizer:
    """Ids of texts, from remembered ids of their words."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = list(set(chain.from_iterable(words)).difference(self.known))
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(set(chain.from_iterable(words)))
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((w, e.ids) for w, e in zip(part, encoded, strict=True))
        return [list(chain.from_iterable(map(self.known.__getitem__, w))) for w in words]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenise every row of ``docs`` and write the blocks to the new folder ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, number = WordTokenizer(shared.value), TaskContext.get().partitionId(), 0
        ids, doc_ids, lengths, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            whole = np.concatenate(ids)
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "doc_ids": doc_ids, "lengths": lengths, "n_ids": len(whole),
                "block": compress(whole)}], schema=pa.schema([
                    ("part", pa.int32()), ("number", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("block", pa.binary())]))

        for rows, texts in text_blocks(batches):
            for doc_id, found in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts.to_pylist()), strict=True):
                ids.append(np.array([*found, end_id], np.int64))
                doc_ids.append(doc_id)
                lengths.append(len(found) + 1)
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield block()
                    ids, doc_ids, lengths, size, number = [], [], [], 0, number + 1
        if ids:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, BLOCKS).write.parquet(path))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            lengths = batch.column("lengths")[row].values.to_numpy().astype(np.int64)
            ids = decompress(batch.column("block")[row].as_py()).astype("<u4")
            ends = np.cumsum(lengths)
            starts = ends - lengths
            sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids")[row].values, pa.array(starts + batch.column("first")[row].as_py()),
                 pa.array(lengths), pa.array(sums, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)).astype(np.int32)),
                                          pa.array(ids.view(np.int32)))],
                names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids of every
    document in the files; a damaged block stops the job."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier.orderBy("part")), F.lit(0)).alias("base"))
    numbers = blocks.select("part", "number", "n_ids").join(parts, "part").select(
        "part", "number", (F.col("base") + F.coalesce(F.sum("n_ids").over(
            earlier.partitionBy("part").orderBy("number")), F.lit(0))).alias("first"))
    return (blocks.join(numbers, ["part", "number"]).select("doc_ids", "lengths", "block", "first")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"))


def load_tokenizer(folder: str | None = None) -> str:
    """The tokenizer definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def token_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the ``documents`` table as token files, then read the files back."""
    path = output_dir(spark, root, "token_files", uuid.uuid4().hex)
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, load_tokenizer())
    return read_token_files(spark, path).drop("ids")
