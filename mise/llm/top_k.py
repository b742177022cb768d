"""Exact search for the vectors with the largest inner products.

Vectors are processed by descending length.  By the Cauchy-Schwarz inequality no inner product
exceeds the product of two lengths, so a block of queries meets only the blocks of candidates
that are long enough to better its weakest result so far.  Within a pair of blocks, vectors are
rotated by the singular vectors of a sample, which moves most of their length into the first
components.  The partial sum over those, plus the product of the remaining lengths, bounds each
score; queries and candidates for which no bound reaches a query's weakest result drop out
before the rest is computed.  What remains is scored in whole numbers.

The order is cut into stretches, each eight times as long as all before it.  The results of one
stretch set the thresholds of the next, so a query passes on few candidates however long the
table is.  Only block numbers and lengths are compared to decide which blocks meet; every pair
of blocks is one unit of work, wherever it runs.

Components x become floor(64 * x).  Vectors that are null or hold a null or non-finite component
take no part, nor do rows without an id.  Of rows that share an id, the one with the greatest
components counts.  Shorter vectors are read as if zeros followed.  Components beyond 2 ** 24 count
as 2 ** 24, so that double precision holds their scores.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.operators.indexing import dense_positions
from mise.sources.store import checkpointed

K, EVERY, SCALE, LARGEST = 20, 20, 64, 1 << 24
SAMPLE = 4096  # vectors that the rotation is fitted to
QUERY_BLOCK, BLOCK, STRIP, GROWTH = 4096, 16_384, 1024, 8

_BLOCKS = "block long, edge double, ids binary, width int, vectors binary, least binary"
_FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id, vector (whole numbers) and length of each vector that takes part."""
    x = F.col(column)
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    limit = F.lit(float(LARGEST))
    whole = F.transform(x, lambda v: F.greatest(-limit, F.least(limit, F.floor(v.cast("double") * SCALE)))
                        .cast("int"))
    rows = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & fits).select("vec_id", whole.alias("vector"))
    rows = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    return checkpointed(rows.withColumn("length", F.sqrt(squares)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows, with zeros after the shorter ones."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int32)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocked(rows: DataFrame, order: list[Column], size: int, width: int) -> DataFrame:
    """``rows`` in blocks of ``size`` along ``order``, whatever the partitions are.  Vectors are
    stored in the narrowest type that holds them; ``edge`` is the first row's length or reach."""
    edge = "reach" if "reach" in rows.columns else "length"

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        values = _matrix(table["vector"].combine_chunks(), width)
        kind = next(t for t in (np.int8, np.int16, np.int32) if np.abs(values).max(initial=0) <= np.iinfo(t).max)
        return pa.table({"block": table["block"][:1], "edge": table[edge][:1], "ids": [table["vec_id"].to_numpy().tobytes()],
                         "width": pa.array([kind().itemsize], pa.int32()), "vectors": [values.astype(kind).tobytes()],
                         "least": [table["least"].to_numpy().tobytes()]})

    placed = dense_positions(rows, order).withColumn("block", F.expr(f"position div {size}"))
    return checkpointed(placed.groupBy("block").applyInArrow(pack, _BLOCKS))


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular vectors of a sample, the one with the most length first.  Any rotation gives
    the same results; a fitting one drops candidates earlier."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    values = _matrix(sample["vector"].combine_chunks(), width).astype(float)
    return np.linalg.svd(values, full_matrices=True)[2].T if len(values) else np.eye(width)


def _stretch() -> Column:
    """The stretch of the order of length that a block belongs to."""
    return F.when(F.col("block") < 1, 0).otherwise(F.floor(F.log(F.col("block").cast("double")) / F.log(F.lit(
        float(GROWTH))) + 1e-9) + 1)


class Search:
    """Best results of a block of queries among candidates that arrive by descending length."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.queries, self.least, self.k = ids, queries.astype(float), least.copy(), k
        self.lengths = np.linalg.norm(self.queries, axis=1)
        self.turn, self.head = turn, max(1, turn.shape[0] // 2)
        turned = self.queries @ turn
        self.turned = turned[:, :self.head].astype(np.float32)
        self.rest = np.linalg.norm(turned[:, self.head:], axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score a strip of candidates."""
        vectors = vectors.astype(float)
        longest = np.linalg.norm(vectors, axis=1).max()
        rows = np.flatnonzero(self.lengths * longest * (1 + 1e-9) >= self.least)
        if not len(rows):
            return
        turned = vectors @ self.turn
        rest = np.linalg.norm(turned[:, self.head:], axis=1)
        bounds = self.turned[rows] @ turned[:, :self.head].T.astype(np.float32)
        bounds += np.outer(self.rest[rows], rest).astype(np.float32)
        slack = 1e-5 * self.lengths[rows] * longest + 1e-3  # more than single precision can lose
        hopeful = bounds >= (self.least[rows] - slack)[:, None].astype(np.float32)
        columns = np.flatnonzero(hopeful.any(axis=0))
        rows = rows[hopeful.any(axis=1)]
        if len(rows):
            columns = columns[np.argsort(ids[columns], kind="stable")]
            self._keep(rows, ids[columns], vectors[columns])

    def _keep(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Merge the exact scores of some queries; ``ids`` ascend."""
        scores = self.queries[rows] @ vectors.T
        own = np.minimum(np.searchsorted(ids, self.ids[rows]), len(ids) - 1)
        same = np.flatnonzero(ids[own] == self.ids[rows])
        scores[same, own[same]] = -np.inf
        better = (scores >= self.least[rows][:, None]).any(axis=1)
        rows, scores = rows[better], scores[better]
        if scores.shape[1] > self.k:
            # The k-th best score decides; of those that equal it, the smallest ids are kept.
            edge = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1:self.k]
            above, level = scores > edge, scores == edge
            chosen = above | level & (np.cumsum(level, axis=1) <= self.k - above.sum(axis=1, keepdims=True))
            at = np.nonzero(chosen)[1].reshape(-1, self.k)
        else:
            at = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
        scores = np.concatenate([self.scores[rows], np.take_along_axis(scores, at, 1)], axis=1)
        found = np.concatenate([self.found[rows], ids[at]], axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.found[rows] = np.take_along_axis(found, order, 1)
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, candidate id and score of each result that may still count."""
        row, column = np.nonzero((self.scores >= self.least[:, None]) & (self.scores > -np.inf))
        return self.ids[row], self.found[row, column], self.scores[row, column].astype(np.int64)


def _searched(turn: np.ndarray, k: int):
    def unpack(batch: pa.RecordBatch, row: int, side: str) -> tuple[np.ndarray, np.ndarray]:
        ids, width, vectors = (batch.column(f"{side}_{c}")[row] for c in ("ids", "width", "vectors"))
        values = np.frombuffer(vectors.as_buffer(), f"i{width.as_py()}")
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        return ids, values.reshape(len(ids), -1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                least = np.frombuffer(batch.column("q_least")[row].as_buffer(), float)
                search = Search(*unpack(batch, row, "q"), least, turn, k)
                ids, vectors = unpack(batch, row, "c")
                for start in range(0, len(ids), STRIP):
                    search.add(ids[start:start + STRIP], vectors[start:start + STRIP])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, search.results())),
                                                 names=["query_id", "vec_id", "score"])
    return run


def _blocked_queries(queries: DataFrame, best: DataFrame | None, width: int, k: int) -> DataFrame:
    """Blocks of queries with their k-th best scores so far.  A query's reach is the shortest
    candidate that can still matter; queries of similar reach share a block."""
    if best is None:
        queries = queries.withColumn("least", F.lit(float("-inf")))
    else:
        weakest = best.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        queries = queries.join(weakest, queries["vec_id"] == weakest["query_id"], "left").withColumn(
            "least", F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))))
    reach = F.when(F.col("least") <= 0, 0.0).otherwise(F.col("least") / F.col("length") * (1 - 1e-9))
    return _blocked(queries.withColumn("reach", reach), [F.col("reach"), F.col("vec_id")], QUERY_BLOCK, width)


def _pairs(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pairs of a block of queries and a block of candidates that is long enough for it."""
    q = queries.select(F.col("block").alias("q"), F.col("edge").alias("reach"))
    c = blocks.select(F.col("block").alias("c"), F.col("edge").alias("longest"))
    return checkpointed(q.join(c, F.col("longest") >= F.col("reach")).select("q", "c"))


def _side(blocks: DataFrame, pairs: DataFrame, side: str, tasks: int) -> DataFrame:
    """A copy of each block for each of its pairs, dealt out by pair."""
    rows = blocks.select(F.col("block").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("ids", "width", "vectors", "least")])
    return rows.join(pairs, side).repartition(tasks, "q", "c")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score: for each row of ``queries``, the ``k`` rows of
    ``vectors`` with other ids and the highest inner products, ties to the smaller id.  Both
    tables have the columns of ``whole_vectors``."""
    width = max(1, vectors.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 0)
    turn = _rotation(vectors, width)
    blocks = _blocked(vectors.withColumn("least", F.lit(0.0)), [F.desc("length"), F.col("vec_id")], BLOCK, width)
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = None
    for stretch in range((blocks.agg(F.max(_stretch())).first()[0] or 0) + 1):
        asked = _blocked_queries(queries, best, width, k)
        some = blocks.where(_stretch() == stretch)
        pairs = _pairs(asked, some)
        tasks = max(1, pairs.count())
        met = _side(asked, pairs, "q", tasks).join(_side(some, pairs, "c", tasks), ["q", "c"])
        found = met.drop("q", "c").mapInArrow(_searched(turn, k), _FOUND)
        found = found if best is None else found.unionByName(best.drop("rank"))
        best = checkpointed(found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))
    return best.select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, root: str) -> DataFrame:
    """The best matches of every twentieth id of the ``embeddings`` table."""
    vectors = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
