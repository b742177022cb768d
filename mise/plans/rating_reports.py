"""How many users rated, and how, over any range of days.

One row per log day holds a mergeable sketch of the day's users and the number of ratings of
each value.  A report over many days merges these rows and reads no rating again; a new day's
log only adds its own row.  The number of users is an estimate, within about 2 per cent; the
quantiles are exact, as ratings have five values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.plans.ratings import read_rating_logs
from mise.session import output_dir

RATINGS = range(1, 6)
SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8 per cent
REPORT_DAYS = 7
QUANTILES = {"low": 0.1, "median": 0.5, "high": 0.9}


def day_sketches(ratings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per log day (and ``keys``, such as recipe_id): users and n_1 to n_5."""
    return ratings.groupBy("log_day", *keys).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"),
        *[F.count_if(F.col("rating") == value).alias(f"n_{value}") for value in RATINGS])


def _quantile(share: float) -> Column:
    """The smallest rating that at least this share of all ratings doesn't exceed."""
    up_to = [sum((F.col(f"n_{value}") for value in range(2, last + 1)), F.col("n_1")) for last in RATINGS]
    return F.coalesce(*[F.when(n >= F.ceil(up_to[-1] * F.lit(share)), value) for value, n in zip(RATINGS, up_to, strict=True)])


def merge_days(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys``, n_users, n_ratings and the rating quantiles over all rows of ``sketches``."""
    merged = sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
        *[F.sum(f"n_{value}").alias(f"n_{value}") for value in RATINGS])
    total = sum((F.col(f"n_{value}") for value in RATINGS[1:]), F.col("n_1"))
    return merged.select(*keys, "n_users", total.alias("n_ratings"),
                         *[_quantile(share).alias(name) for name, share in QUANTILES.items()])


def trailing_report(sketches: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """For each day with ratings, the report over the ``days`` days that end with it."""
    ends = sketches.select(F.col("log_day").alias("day")).distinct()
    spread = sketches.withColumn("day", F.explode(F.sequence("log_day", F.date_add("log_day", days - 1))))
    return merge_days(spread.join(ends, "day", "left_semi"), ["day"])


def rating_day_sketches_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the sketches of every log day, and report on the week up to each day from them."""
    path = output_dir(spark, root, "ratings", "day_sketches")
    day_sketches(read_rating_logs(spark, root, quarantine=False)).write.mode("overwrite").parquet(path)
    return trailing_report(spark.read.parquet(path))
