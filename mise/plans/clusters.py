"""K-means over bag-of-words vectors of each sampled recipe's keywords.

The sample is materialised once (checkpointed), vectorised with MLlib's
``CountVectorizer`` and clustered for k = 10, 20, ... 100 with a fixed seed.
Fits run to convergence (``tol = 0``), so every centre is the mean of its points
and the reported cost is the sum of squared distances to the nearest centre.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.plans.keywords import description_keywords, sample_exact
from mise.sources.store import checkpointed

KS = tuple(range(10, 101, 10))
SEED = 1
MAX_ITER = 1000


def keyword_vectors(sample: DataFrame) -> DataFrame:
    """(recipe_id, features) term-count vectors over the sample's keyword vocabulary."""
    cv = CountVectorizer(inputCol="keywords", outputCol="features", minDF=1.0, minTF=1.0)
    return cv.fit(sample).transform(sample).select("recipe_id", "features")


def fit(vectors: DataFrame, k: int, seed: int = SEED) -> KMeansModel:
    return KMeans(k=k, seed=seed, maxIter=MAX_ITER, tol=0.0, featuresCol="features",
                  predictionCol="cluster").fit(vectors)


def sweep(vectors: DataFrame, ks=KS, seed: int = SEED, parallel: int = 4) -> list[tuple[int, float]]:
    """(k, sse) per k; the fits are independent, so they run as concurrent Spark jobs."""
    def one(k: int) -> tuple[int, float]:
        return k, float(fit(vectors, k, seed).summary.trainingCost)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(one, ks))


def _sample_vectors(spark: SparkSession, root: str) -> DataFrame:
    table = description_keywords(spark, root)
    sample = sample_exact(table.where(F.size("keywords") > 0).select("recipe_id", "keywords"))
    return checkpointed(keyword_vectors(checkpointed(sample))).persist()


# Jobs ---------------------------------------------------------------------------

def keyword_cluster_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    vectors = _sample_vectors(spark, root)
    return spark.createDataFrame(sweep(vectors), "k int, sse double")


def assign_keyword_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    vectors = _sample_vectors(spark, root)
    model = fit(vectors, max(KS))
    return model.transform(vectors).select("recipe_id", F.col("cluster").cast("int"))
