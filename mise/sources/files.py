"""Readers for file-based inputs: daily rating-log CSV folders and word lists.

Both read with declared schemas.  A daily log file carries no day column, so the
log day is taken from the file name (``..._YYYY-MM-DD.csv`` or ``YYYY-MM-DD.csv``)
through Spark's hidden ``_metadata`` column, with no listing on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mise.functions.text import trim_ws

LOG_CSV = T.StructType([T.StructField(c, T.StringType()) for c in
                        ["user_id", "recipe_id", "rating", "date_time"]])
FILE_DAY = r"(\d{4}-\d{2}-\d{2})[^/]*$"


def read_rating_log_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All daily log CSV files under ``folder`` as rating_log rows (all text).

    Files have a header line ``UserID,RecipeID,rating,DateTime``; columns are read
    by position with the declared schema, and ``log_day`` comes from the file name.
    """
    raw = (spark.read.schema(LOG_CSV).option("header", True).option("multiLine", False)
           .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").csv(folder))
    return raw.select("*", F.regexp_extract(F.col("_metadata.file_name"), FILE_DAY, 1)
                      .alias("log_day")).select("user_id", "recipe_id", "rating", "date_time",
                                                F.nullif(F.col("log_day"), F.lit("")).alias("log_day"))


def read_word_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """A one-entry-per-line word list as lexicon rows (list_name, entry), raw lines kept."""
    return spark.read.text(path).select(F.lit(list_name).alias("list_name"),
                                        F.col("value").alias("entry"))


def clean_word_list(words: DataFrame) -> DataFrame:
    """Trimmed, non-blank, distinct entries."""
    return (words.select("list_name", trim_ws(F.col("entry")).alias("entry"))
            .where(F.col("entry") != "").distinct())
