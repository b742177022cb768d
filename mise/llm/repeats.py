"""Remove every byte that lies in a 400-byte string which also starts somewhere else.

1. Each 400-byte window of a text gets a key: the smallest hash of its 100-byte pieces.
   Equal windows have equal keys, and a key lasts for a run of windows (a segment), so a
   text has about one segment per 150 bytes.
2. Segments with equal bytes are repeats as a whole; they are found by grouping hashes.
3. Other segments that share a key may share some of their windows.  One copy of each goes to
   a shard of about 64 kilobytes, which is sorted within the processor's cache.  There a
   Burrows-Wheeler transform is built and reduced to its runs.  The common length with the
   neighbouring suffixes is measured only at the ends of runs; between them it falls by one
   from byte to byte, so one pass over the text gives every position's longest match
   elsewhere.  Positions with 400 bytes or more are repeats.
4. A key with more than ``HOT`` different segments (a popular passage in many surroundings)
   would fill a shard, so its windows are hashed and counted across all tasks.

Null and empty texts, and texts under 400 bytes, lose nothing.  Repeated rows are copies of
each other.  Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.blocks import BLOCK_BYTES, StringHashes, text_blocks, utf8
from mise.sources.store import checkpointed

LENGTH, PIECE = 400, 100
PIECES = LENGTH - PIECE + 1
SHARD_BYTES, HOT = 1 << 16, 1000


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours, from running ones over fixed blocks."""
    n = len(values) - width + 1
    edge = np.iinfo(np.uint64).max if best is np.minimum else 0
    table = np.full(-(-len(values) // width) * width, edge, np.uint64)
    table[:len(values)] = values
    table = table.reshape(-1, width)
    left = best.accumulate(table, axis=1).ravel()
    right = best.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(right[:n], left[width - 1:width - 1 + n])


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, max_bytes=BLOCK_BYTES // 4):
        data, offsets = utf8(texts)
        if len(data) < LENGTH:
            continue
        hashes = StringHashes(data)
        places = np.arange(len(data) - PIECE + 1)
        pieces = hashes.of(places, places + PIECE)
        keys = _sliding(pieces, PIECES, np.minimum)
        owner = np.searchsorted(offsets, np.arange(len(keys)), side="right") - 1
        inside = np.arange(len(keys)) + LENGTH <= offsets[owner + 1]
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(new)
        breaks = np.append(np.flatnonzero(new | ~inside), len(keys))
        ends = breaks[np.searchsorted(breaks, starts, side="right")]
        # A piece that is some window's smallest, twice in a row: windows may repeat inside.
        reach = np.concatenate([np.zeros(PIECES - 1, np.uint64), np.where(inside, keys, 0),
                                np.zeros(PIECES - 1, np.uint64)])
        least = np.flatnonzero(pieces == _sliding(reach, PIECES, np.maximum)[:len(pieces)])
        twice = np.concatenate([[0], np.cumsum(pieces[least[1:]] == pieces[least[:-1]]), [0]])
        a, b = np.searchsorted(least, starts), np.searchsorted(least, ends + PIECES - 1)
        yield pa.RecordBatch.from_arrays(
            [rows.column("row").take(pa.array(owner[starts])), pa.array((starts - offsets[owner[starts]]).astype(np.int32)),
             pa.array((ends - starts).astype(np.int32)), pa.array(keys[starts].view(np.int64)),
             pa.array(hashes.of(starts, ends + LENGTH - 1).view(np.int64)),
             pa.array(twice[np.maximum(b - 1, a)] > twice[a])],
            names=["row", "start", "windows", "key", "content", "inner"])


def longest_matches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each position of the texts (end to end, one separator after each): the length of
    the longest string that starts there and also elsewhere; and the texts' first positions."""
    sizes = np.array([len(t) + 1 for t in texts])
    n = int(sizes.sum())
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    symbols[np.cumsum(sizes) - 1] = 256 + np.arange(len(texts))  # separators match nothing
    rank, levels, step = symbols, [symbols], 1
    while True:
        pairs = rank * (n + 257) + np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))[:n]
        order = np.argsort(pairs)
        ordered = pairs[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        if rank[order[-1]] == n - 1:
            break
        levels.append(rank)
        step *= 2
    transform = symbols[order - 1]
    ends = np.flatnonzero(transform[1:] != transform[:-1])  # last row of each run
    above, below = order[ends], order[ends + 1]
    common, a, b = np.zeros(len(ends), np.int64), above.copy(), below.copy()
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][np.minimum(a, n - 1)] == levels[level][np.minimum(b, n - 1)]
        common += same << level
        a, b = above + common, below + common
    reach = np.zeros(n, np.int64)
    reach[above] = above + common
    reach[below] = np.maximum(reach[below], below + common)
    return np.maximum.accumulate(reach) - np.arange(n), np.cumsum(sizes) - sizes


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _match_shard(rows: pd.DataFrame) -> pd.DataFrame:
    matches, first = longest_matches(list(rows["bytes"]))
    begin, end = _runs(matches >= LENGTH)
    text = np.searchsorted(first, begin, side="right") - 1
    shift = rows["start"].to_numpy()[text] - first[text]
    return pd.DataFrame({"row": rows["row"].to_numpy()[text], "start": (begin + shift).astype(np.int32),
                         "end": (end + shift + LENGTH - 1).astype(np.int32)})


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in batches:
        for at in range(len(batch)):
            text, wanted = batch.column("text")[at].as_py().encode(), batch.column("wanted")[at].as_py()
            yield pa.RecordBatch.from_pylist(
                [{"row": batch.column("row")[at].as_py(), "start": w["start"], "key": w["key"], "hot": w["hot"],
                  "bytes": text[w["start"]:w["start"] + w["windows"] + LENGTH - 1]} for w in wanted],
                schema=pa.schema([("row", pa.int64()), ("start", pa.int32()), ("key", pa.int64()), ("hot", pa.bool_()),
                                  ("bytes", pa.binary())]))


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, start, key, content in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "key", "bytes")),
                                            strict=True):
            places = np.arange(len(content) - LENGTH + 1)
            found = StringHashes(np.frombuffer(content, np.uint8)).of(places, places + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), row)), pa.array((places + start).astype(np.int32)),
                 pa.array(np.full(len(places), key)), pa.array(found.view(np.int64))],
                names=["row", "start", "key", "window"])


def _shared_windows(pieces: DataFrame) -> DataFrame:
    """Ranges of the windows of popular segments that occur more than once."""
    windows = pieces.drop("hot").mapInArrow(_windows, "row long, start int, key long, window long")
    repeated = windows.groupBy("key", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return windows.join(repeated, ["key", "window"]).selectExpr("row", "start", f"start + {LENGTH} as end")


def repeated_ranges(texts: DataFrame, hot: int = HOT) -> DataFrame:
    """(row, start, end): byte ranges of ``texts`` (row, text and maybe others) that repeats cover;
    they may overlap."""
    segments = checkpointed(texts.select("row", "text").mapInArrow(
        _segments, "row long, start int, windows int, key long, content long, inner boolean"))
    distinct = segments.groupBy("key", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.max("inner").alias("inner"),
        F.min(F.struct("row", "start", "windows")).alias("one"))
    copied = segments.join(distinct.where("copies > 1").select("key", "content"), ["key", "content"])
    ranges = copied.selectExpr("row", "start", f"start + windows + {LENGTH - 1} as end")

    shared = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("contents"), F.max("inner").alias("inside"))
    wanted = checkpointed(distinct.join(shared.where("contents > 1 or inside"), "key")
                          .select("one.*", "key", (F.col("contents") > hot).alias("hot")))
    shards = wanted.count() * (LENGTH + PIECES // 2) // SHARD_BYTES + 1
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "key", "hot")).alias("wanted"))
    # All columns go along: whoever joins the same texts by row again then shares this shuffle.
    pieces = texts.join(lists, "row").mapInArrow(
        _cut, "row long, start int, key long, hot boolean, bytes binary")
    matched = (pieces.where("not hot").groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)))
               .applyInPandas(_match_shard, "row long, start int, end int"))
    ranges = ranges.unionByName(matched)
    if not wanted.where("hot").isEmpty():
        ranges = ranges.unionByName(_shared_windows(pieces.where("hot")))
    return ranges


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        data, offsets = utf8(texts)
        spans, kept = [], []
        for a, b, found in zip(offsets[:-1], offsets[1:], rows.column("ranges"), strict=True):
            depth = np.zeros(b - a + 1, np.int64)
            if found.is_valid and len(found.values):
                np.add.at(depth, found.values.field("start").to_numpy(), 1)
                np.add.at(depth, found.values.field("end").to_numpy(), -1)
            removed = np.cumsum(depth)[:-1] > 0
            spans.append(np.stack(_runs(removed), axis=1).tolist())
            kept.append(data[a:b][~removed].tobytes())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(spans, pa.list_(pa.list_(pa.int32()))),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, hot: int = HOT) -> DataFrame:
    """doc_id, n_bytes, spans (removed byte ranges) and kept (remaining bytes) of every row."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(texts, hot)
    lists = ranges.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return texts.join(lists, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        _remove, "doc_id long, n_bytes long, spans array<array<int>>, kept binary")


def repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """Remove long repeats from every text of the ``documents`` table."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    removed = "aggregate(spans, 0L, (n, s) -> n + s[1] - s[0])"
    return found.selectExpr("doc_id", "n_bytes", f"{removed} as n_removed", "cast(size(spans) as long) as n_spans",
                            "sha2(kept, 256) as kept_sha256")
