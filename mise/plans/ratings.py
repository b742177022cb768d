"""Daily rating logs: parsing, the nightly slice, latest ratings and the user index.

Log lines are text as written.  Parsing is explicit and total: every line either
becomes a typed rating, is dropped as "not rated" (rating 0), or goes to
quarantine with the first reason it fails.  Timestamps are built with an explicit
UTC zone, so the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.text import trim_ws
from mise.operators.indexing import dense_positions
from mise.session import output_dir
from mise.sources.tables import read_table

INT32_MAX = 2**31 - 1
MATRIX_COLUMNS = 100
DATE_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z?)$"
DAY = r"^(\d{4})-(\d{2})-(\d{2})$"
RATING_COLUMNS = ["user_id", "recipe_id", "rating", "rated_at", "log_day"]


def _utc_time(c: Column) -> Column:
    """A real UTC time from 'YYYY-MM-DD HH:MM:SS' (or with 'T' and optional 'Z'), else null.

    Once the shape matches, the fields sit at fixed positions and are read with
    ``substring``; ``try_make_timestamp`` rejects impossible dates and times.
    """
    part = [F.substring(c, pos, size).cast("int")
            for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(c.rlike(DATE_TIME_SHAPE) & (part[5] < 60),
                  F.try_make_timestamp(*part[:5], part[5].cast("decimal(8,6)"), F.lit("UTC")))


def _day(c: Column) -> Column:
    return F.when(c.rlike(DAY), F.try_to_date(c, "yyyy-MM-dd"))


def parse_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw log lines into typed ratings and quarantined lines with a reason."""
    t = {c: trim_ws(F.col(c)) for c in ["user_id", "recipe_id", "rating", "date_time", "log_day"]}
    rid = F.when(t["recipe_id"].rlike(r"^[0-9]+$"), t["recipe_id"].try_cast("bigint"))
    rating = F.when(t["rating"].rlike(r"^[0-9]+$"), t["rating"].try_cast("bigint"))
    rated_at, log_day = _utc_time(t["date_time"]), _day(t["log_day"])
    reason = (
        F.when(F.coalesce(t["user_id"], F.lit("")) == "", "missing user id")
        .when(rid.isNull() | (rid > INT32_MAX), "recipe id is not a 32-bit integer")
        .when(rating.isNull() | (rating > 5), "rating is not a whole number 0 to 5")
        .when(rated_at.isNull(), "date_time is not a real UTC time")
        .when(log_day.isNull(), "log_day is not a real date")
    )
    parsed = lines.select(
        t["user_id"].alias("user_id"), rid.cast("int").alias("recipe_id"),
        rating.cast("int").alias("rating"), rated_at.alias("rated_at"),
        log_day.alias("log_day"), reason.alias("reason"),
        *[F.col(c).alias(f"raw_{c}") for c in t])
    good = parsed.where(F.col("reason").isNull() & (F.col("rating") != 0)).select(*RATING_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{c}").alias(c) for c in t], "reason")
    return good, bad


def previous_day(ratings: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rows filed in the daily log of the day before ``as_of`` (by file day)."""
    return ratings.where(F.col("log_day") == F.date_sub(F.lit(str(as_of)).cast("date"), 1))


def latest(ratings: DataFrame) -> DataFrame:
    """Newest rating per (user, recipe); on equal times the higher rating.

    (time, rating) is packed into one long, ``micros * 8 + rating`` (ratings are
    1..5), whose maximum is the wanted row; a plain ``max`` is a hash aggregate
    that combines map-side, so a user or recipe with very many ratings is reduced
    before the shuffle.
    """
    packed = F.unix_micros("rated_at") * 8 + F.col("rating")
    best = ratings.groupBy("user_id", "recipe_id").agg(F.max(packed).alias("_p"))
    rating = F.pmod("_p", F.lit(8))
    return best.select("user_id", "recipe_id", rating.cast("int").alias("rating"),
                       F.timestamp_micros(((F.col("_p") - rating) / 8).cast("bigint")).alias("rated_at"))


def user_index(latest_ratings: DataFrame) -> DataFrame:
    """Dense 0-based index per user: most rows first, ties by user id."""
    counts = latest_ratings.groupBy("user_id").agg(F.count("*").alias("n"))
    indexed = dense_positions(counts, [F.col("n").desc(), F.col("user_id").asc()], "user_index")
    return indexed.select("user_id", F.col("user_index").cast("int"))


def unpivot_matrix(wide: DataFrame, *id_cols: str) -> DataFrame:
    """A wide user × recipe matrix (one column per recipe id) to long rated rows."""
    ids = list(id_cols or ["user_id"])
    value_cols = [c for c in wide.columns if c not in ids]
    long = wide.unpivot(ids, value_cols, "recipe_id", "rating")
    return long.where(F.col("rating").isNotNull() & (F.col("rating") != 0)).select(
        *ids, F.col("recipe_id").cast("int"), F.col("rating").cast("int"))


# Jobs ---------------------------------------------------------------------------

def read_rating_logs(spark: SparkSession, root: str, quarantine: bool = True) -> DataFrame:
    good, bad = parse_logs(read_table(spark, root, "rating_log"))
    if quarantine:
        bad.write.mode("overwrite").parquet(output_dir(spark, root, "ratings", "quarantine"))
    return good


def read_rating_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return read_rating_logs(spark, root)


def previous_day_log_job(spark: SparkSession, root: str, as_of: str = "2026-03-02") -> DataFrame:
    return previous_day(read_rating_logs(spark, root, quarantine=False), as_of)


def latest_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return latest(read_rating_logs(spark, root, quarantine=False))


def user_index_job(spark: SparkSession, root: str) -> DataFrame:
    return user_index(latest(read_rating_logs(spark, root, quarantine=False)))


def block_matrix(ratings: DataFrame) -> DataFrame:
    """Ratings as a matrix of fixed width (0 = unrated): one row per user and block of
    ``MATRIX_COLUMNS`` consecutive recipe ids, one column per id within the block."""
    return (ratings.withColumn("block", F.floor(F.col("recipe_id") / MATRIX_COLUMNS))
            .withColumn("place", F.pmod("recipe_id", F.lit(MATRIX_COLUMNS)).cast("string"))
            .groupBy("user_id", "block").pivot("place", [str(k) for k in range(MATRIX_COLUMNS)])
            .agg(F.first("rating")).na.fill(0))


def unpivot_rating_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Every latest rating, by way of the rating matrix, the wide form in which ratings are
    handed over; unrated cells are dropped."""
    wide = block_matrix(latest(read_rating_logs(spark, root, quarantine=False)))
    return unpivot_matrix(wide, "user_id", "block").select(
        "user_id", (F.col("block") * MATRIX_COLUMNS + F.col("recipe_id")).cast("int").alias("recipe_id"), "rating")
