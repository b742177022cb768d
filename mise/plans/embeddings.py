"""Skip-gram word vectors per corpus and nearest-neighbour words.

Vectors are trained by skip-gram (20 dimensions, window 3, minimum count 10, 100 epochs, fixed
seed) on the corpora as written and read back, and one MLlib ``Word2VecModel`` per corpus is saved
under its name.  Training goes through counted pairs of words, so that its time hardly follows the
length of a corpus.

Neighbour search keeps the vectors as a table.  Blocks of query words meet blocks of
vectors, each pair of blocks is scored by one NumPy matrix product, and the best of all
pairs are merged.  The exact search pairs all blocks.  The approximate one pairs only words
that fall into the same bucket of some random projection, so its work per word follows the
bucket size and not the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.operators import skip_gram
from mise.operators.ranking import top_k
from mise.plans.chat import distinct_events
from mise.plans.corpora import CORPORA, written_corpora
from mise.session import state_dir
from mise.sources.store import checkpointed, table_exists
from mise.sources.tables import read_table, table_path

DIM, WINDOW, MIN_COUNT, EPOCHS, SEED = 20, 3, 10, 100, 1
NEIGHBOURS = 10
# At most so many parts of a corpus are trained side by side and added up after each epoch.  The
# order of adding shows in the last digits, so it is one setting for every cluster.
PARTITIONS = 10
BLOCK_WORDS = 2000
# Random projections, and words in a bucket of each on average.  Even among a million evenly
# spread vectors, most near pairs share one of so many buckets.
PROJECTIONS, BUCKET_WORDS = 24, 1000


def word2vec(partitions: int = PARTITIONS) -> Word2Vec:
    return Word2Vec(vectorSize=DIM, windowSize=WINDOW, minCount=MIN_COUNT, maxIter=EPOCHS,
                    seed=SEED, numPartitions=partitions, inputCol="tokens", outputCol="vector")


def save_model(vectors: DataFrame, path: str) -> None:
    """Save (word, vector) rows as a ``Word2VecModel`` (overwriting).

    MLlib makes such models only by a fit.  A fit on one word, repeated, writes the model's
    description; the table of vectors beside it is then replaced by the given one.
    """
    estimator = word2vec()
    word = vectors.sparkSession.createDataFrame([(["-"] * MIN_COUNT,)], "tokens array<string>")
    model = estimator.fit(word, {estimator.maxIter: 1})
    model.copy({model.maxIter: EPOCHS}).write().overwrite().save(path)
    vectors.select("word", "vector").write.mode("overwrite").parquet(f"{path}/data")


def train_corpus(sentences: DataFrame, model_path: str) -> DataFrame:
    """Fit, save (overwriting) and return (word, count, vector) for one corpus."""
    counts = (sentences.select(F.explode("tokens").alias("word")).where("word is not null")
              .groupBy("word").agg(F.count("*").alias("count")).where(F.col("count") >= MIN_COUNT)
              .orderBy(F.desc("count"), "word").toArrow())
    words = dict(zip(*(column.to_pylist() for column in counts.columns), strict=True))
    trained = skip_gram.train(sentences, words, DIM, WINDOW, EPOCHS, SEED, PARTITIONS)
    vectors = sentences.sparkSession.createDataFrame(
        counts.append_column("vector", pa.array(list(trained), pa.list_(pa.float32()))))
    save_model(vectors, model_path)
    return vectors


def train_all(spark: SparkSession, root: str) -> DataFrame:
    """Train one model per corpus, the three fits running as concurrent Spark jobs."""
    sentences = written_corpora(spark, root)
    base = state_dir(spark, table_path(root, "recipe_docs"), "word2vec")

    def one(name: str) -> DataFrame:
        vec = checkpointed(train_corpus(sentences.where(F.col("corpus") == name), f"{base}/{name}"))
        return vec.select(F.lit(name).alias("corpus"), "word", "count", "vector")

    with ThreadPoolExecutor(max_workers=len(CORPORA)) as pool:
        parts = list(pool.map(one, CORPORA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = checkpointed(out)
    out.write.mode("overwrite").parquet(f"{base}/vectors")
    return out


def saved_vectors(spark: SparkSession, root: str, corpus: str) -> DataFrame:
    base = state_dir(spark, table_path(root, "recipe_docs"), "word2vec")
    if not table_exists(spark, f"{base}/vectors"):
        train_all(spark, root)
    # Materialised: retraining rewrites the saved vectors.
    return checkpointed(spark.read.parquet(f"{base}/vectors").where(F.col("corpus") == corpus))


def _unit(vectors: DataFrame) -> DataFrame:
    """(word, vector) with every vector scaled to length one; zero vectors stay zero."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return vectors.select("word", "vector", length.alias("length")).select("word", F.transform(
        "vector", lambda x: F.coalesce(F.try_divide(x.cast("double"), F.col("length")), F.lit(0.0))).alias("vector"))


def _nearest_in_buckets(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k most similar words among those in a query's buckets.  Both sides have
    ``bucket, word, vector`` rows, with vectors of length one."""
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias(name))

    sizes = parts(queries, "query_parts").join(parts(vectors, "vector_parts"), "bucket")

    def blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return rows.join(sizes, "bucket").select(
            "bucket", "word", "vector", F.pmod(F.xxhash64("word"), f"{own}_parts").alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_parts") - 1)).alias(other))

    def score(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or known.empty:
            return pd.DataFrame({"word": [], "neighbor": [], "similarity": []})
        a, b = (np.array(side["vector"].tolist()) for side in (asked, known))
        rough = a @ b.T
        last = max(0, len(b) - k - 1)  # one more than k, as the word itself may be among them
        row, col = np.nonzero(rough >= np.partition(rough, last, axis=1)[:, last, None] - 1e-9)
        # Summed pair by pair, equal vectors tie exactly whatever block they are in.
        found = pd.DataFrame({"word": asked["word"].to_numpy()[row], "neighbor": known["word"].to_numpy()[col],
                              "similarity": (a[row] * b[col]).sum(axis=1)})
        found = found[found["word"] != found["neighbor"]]
        return found.sort_values(["similarity", "neighbor"], ascending=[False, True]).groupby("word").head(k)

    keys = ["bucket", "query", "vector_part"]
    asked = blocks(queries, "query", "vector").toDF("bucket", "word", "vector", "query", "vector_part")
    known = blocks(vectors, "vector", "query").toDF("bucket", "word", "vector", "vector_part", "query")
    pairs = (asked.groupBy(*keys).cogroup(known.groupBy(*keys))
             .applyInPandas(score, "word string, neighbor string, similarity double")
             .groupBy("word", "neighbor").agg(F.max("similarity").alias("similarity")))
    return top_k(pairs, ["word"], [F.col("similarity").desc(), F.col("neighbor").asc()], k).select(
        "word", "rank", "neighbor", "similarity")


def nearest_words(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For each query word, the k most cosine-similar other words (ties by word)."""
    known = _unit(vectors).select(F.lit(0).cast("bigint").alias("bucket"), "word", "vector")
    return _nearest_in_buckets(known.join(queries.select("word"), "word", "left_semi").select(*known.columns), known, k)


def bucketed(vectors: DataFrame) -> DataFrame:
    """(bucket, word, vector): each word once per random projection, in the bucket that its
    sides of some random planes through the middle of all vectors name."""
    bits = max(0, math.ceil(math.log2(max(1, vectors.count()) / BUCKET_WORDS)))
    units = _unit(vectors)
    means = dict(units.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col")).collect())
    middle = np.array([means.get(place, 0.0) for place in range(DIM)])
    planes = np.random.default_rng(SEED).normal(size=(PROJECTIONS if bits else 1, bits, DIM))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            centred = np.array(batch["vector"].tolist()) - middle
            for number, plane in enumerate(planes):
                sides = (centred @ plane.T > 0) @ (1 << np.arange(bits, dtype=np.int64))
                yield batch.assign(bucket=(number << bits) + sides.astype(np.int64))[["bucket", "word", "vector"]]

    return units.mapInPandas(deal, "bucket long, word string, vector array<double>")


def approx_nearest_words(vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """For every word, its k most similar words among those that share a bucket with it."""
    rows = checkpointed(bucketed(vectors))
    return _nearest_in_buckets(rows, rows, k)


# Jobs ---------------------------------------------------------------------------

def train_word_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    return train_all(spark, root)


def similar_words_job(spark: SparkSession, root: str) -> DataFrame:
    vectors = saved_vectors(spark, root, "ingredient")
    texts = (distinct_events(read_table(spark, root, "chat_events"), "text")
             .select(F.col("text").alias("word")).distinct())
    queries = texts.join(vectors.select("word"), "word", "left_semi")
    return nearest_words(queries, vectors)


def approx_similar_words_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_nearest_words(saved_vectors(spark, root, "ingredient"))

