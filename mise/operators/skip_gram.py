"""Skip-gram word vectors from counted pairs of words.

Skip-gram with hierarchical softmax learns to tell the words around a word: each word is a path
through a Huffman tree, and at every node of the path the vector of a nearby word says which way
to go.  The loss depends on a corpus only through how often each word has been near each other
word.  So the corpus is read once to count these pairs, and every epoch then goes through all
counted pairs, each with its full weight, instead of all sentences.  An epoch's work follows the
number of different pairs, which grows far more slowly than the text.

Tasks hold the counts and work out the slopes of the loss; the driver holds the vectors alone, as
for any model that is trained by gradients.  The same corpus and seed give the same vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCES_AT_ONCE = 2000
PAIRS_IN_TASK = 200_000  # unless that takes more tasks than allowed
RATE = 0.1
# A word near which paths pass a node: how often they do, and how often they turn right there.
# ``order`` lists a block's cells by node.
CELL = np.dtype([("near", "<i4"), ("node", "<i4"), ("order", "<i4"), ("right", "<f4"), ("all", "<f4")])


def huffman_paths(counts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ends, nodes, sides): the path of word i is nodes[ends[i]:ends[i + 1]], and sides says
    where it turns right.  There is one node less than words."""
    size = len(counts)
    parent, side = np.zeros(2 * size, np.int64), np.zeros(2 * size, bool)
    queue = [(count, i) for i, count in enumerate(counts)]
    heapq.heapify(queue)
    for node in range(size, 2 * size - 1):
        (a, left), (b, right) = heapq.heappop(queue), heapq.heappop(queue)
        parent[[left, right]], side[right] = node, True
        heapq.heappush(queue, (a + b, node))
    ends, nodes, sides = [0], [], []
    for at in range(size):
        while at < 2 * size - 2:
            sides.append(side[at])
            at = parent[at]
            nodes.append(at - size)
        ends.append(len(nodes))
    return np.array(ends), np.array(nodes, np.int64), np.array(sides, bool)


def count_pairs(sentences: DataFrame, words: list[str], window: int) -> DataFrame:
    """(near, word, weight) for all words, given by their places in ``words``, that stand at most
    ``window`` words apart once other words are left out.  Nearer ones weigh more: a pair d words
    apart counts as (window + 1 - d) / window, its share in windows of random width."""
    shared = sentences.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.string())
        for tokens in (batch.column("tokens").slice(start, SENTENCES_AT_ONCE) for batch in batches
                       for start in range(0, len(batch), SENTENCES_AT_ONCE)):
            row = np.repeat(np.arange(len(tokens)), tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            place = pc.index_in(tokens.flatten(), value_set=known).fill_null(-1).to_numpy(zero_copy_only=False)
            row, place = row[place >= 0], place[place >= 0].astype(np.int64)
            keys, weights = [], []
            for apart in range(1, window + 1):
                same = row[apart:] == row[:-apart]
                a, b = place[:-apart][same], place[apart:][same]
                keys += [a * len(known) + b, b * len(known) + a]
                weights.append(np.full(2 * len(a), window + 1 - apart))
            pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
            sums = np.bincount(at, np.concatenate(weights), len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs // len(known)), pa.array(pairs % len(known)), pa.array(sums)],
                                             names=["near", "word", "weight"])

    return (sentences.select("tokens").mapInArrow(count, "near long, word long, weight long")
            .groupBy("near", "word").agg((F.sum("weight") / window).alias("weight")))


def _cells(pairs: DataFrame, paths: tuple[np.ndarray, np.ndarray, np.ndarray], partitions: int) -> DataFrame:
    """Blocks of (near, node) cells: how often a path near the word passes the node, and turns right."""
    shared = pairs.sparkSession.sparkContext.broadcast(paths)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, nodes, sides = shared.value
        for batch in batches:
            near, word, weight = (column.to_numpy() for column in batch.columns)
            steps = ends[word + 1] - ends[word]
            at = np.arange(steps.sum()) + np.repeat(ends[word] - np.cumsum(steps) + steps, steps)
            weight = np.repeat(weight, steps)
            keys, cell = np.unique(np.repeat(near, steps) * len(ends) + nodes[at], return_inverse=True)
            block = np.zeros(len(keys), CELL)
            block["near"], block["node"] = keys // len(ends), keys % len(ends)
            block["order"] = np.argsort(block["node"], kind="stable")
            block["all"] = np.bincount(cell, weight, len(keys))
            block["right"] = np.bincount(cell, weight * sides[at], len(keys))
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], names=["block"])

    return (pairs.repartition(partitions, "near").sortWithinPartitions("near", "word")
            .select("near", "word", "weight").mapInArrow(cells, "block binary"))


def _add_by(total: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add rows to the places of ``total`` that sorted ``places`` name."""
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    total[places[starts]] += np.add.reduceat(rows, starts)


def slopes(blocks: Iterator[bytes], near: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slopes of the log-likelihood of some blocks: the words they hold, the slopes of these
    words' vectors, and those of all nodes' vectors."""
    near_slope, node_slope, seen = np.zeros_like(near), np.zeros_like(node), np.zeros(len(near), bool)
    for block in blocks:
        cells = np.frombuffer(block, CELL)
        a, b = near[cells["near"]], node[cells["node"]]
        right = (1 + np.tanh(np.einsum("ij,ij->i", a, b) / 2)) / 2
        missed = (cells["right"] - cells["all"] * right)[:, None]
        seen[cells["near"]] = True
        _add_by(near_slope, cells["near"], missed * b)
        _add_by(node_slope, cells["node"][cells["order"]], (missed * a)[cells["order"]])
    own = np.flatnonzero(seen)
    return own, near_slope[own], node_slope


class _Climber:
    """Steps up the slopes, each number at its own pace (Adam)."""

    def __init__(self, values: np.ndarray):
        self.values, self.mean, self.square, self.steps = values, np.zeros_like(values), np.zeros_like(values), 0

    def step(self, slope: np.ndarray, rate: float) -> None:
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.001 * (slope * slope - self.square)
        pace = np.sqrt(self.square / (1 - 0.999 ** self.steps)) + 1e-8
        self.values += (rate / (1 - 0.9 ** self.steps) * self.mean / pace).astype(np.float32)


def train(sentences: DataFrame, counts: dict[str, int], dim: int, window: int, epochs: int, seed: int,
          partitions: int) -> np.ndarray:
    """One vector for each word of ``counts``, in its order, from sentences with ``tokens``.
    At most ``partitions`` tasks share an epoch."""
    context = sentences.sparkSession.sparkContext
    random = np.random.default_rng(seed)
    near = _Climber(((random.random((len(counts), dim)) - 0.5) / dim).astype(np.float32))
    node = _Climber(np.zeros((max(len(counts) - 1, 1), dim), np.float32))
    if len(counts) < 2:
        return near.values
    pairs = count_pairs(sentences, list(counts), window).persist()
    partitions = min(partitions, pairs.count() // PAIRS_IN_TASK + 1)
    blocks = (_cells(pairs, huffman_paths(list(counts.values())), partitions).rdd
              .map(lambda row: bytes(row.block)).persist(StorageLevel.MEMORY_AND_DISK))
    for epoch in range(epochs):
        vectors = context.broadcast((near.values, node.values))
        near_slope, node_slope = np.zeros_like(near.values), np.zeros_like(node.values)
        for own, some, rest in blocks.mapPartitions(lambda part: [slopes(part, *vectors.value)]).collect():
            near_slope[own] = some
            node_slope += rest
        vectors.destroy()
        rate = RATE * (1 - epoch / epochs)
        near.step(near_slope, rate)
        node.step(node_slope, rate)
    blocks.unpersist()
    pairs.unpersist()
    return near.values
