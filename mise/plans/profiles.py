"""Questionnaire submissions to one profile per user.

Multi-select answers arrive as list text such as ``['60', '61']``.  A submission
whose ``job`` or ``style`` text is not such a list goes to quarantine with a
reason; it is never evaluated as code.  The latest valid submission per user wins,
chosen with ``max_by`` (a partial aggregate, so a user with very many submissions
is reduced map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.functions.text import trim_ws
from mise.operators.ranking import latest_by
from mise.session import state_dir
from mise.sources.store import checkpointed, table_exists
from mise.sources.tables import read_table, table_path

# A list of zero or more single-quoted strings: [], ['a'], ['a', 'b'].
LIST_TEXT = r"^\[\s*('[^']*'(\s*,\s*'[^']*')*)?\s*\]\z"
QUOTED = r"'([^']*)'"

# Allowed answer codes of the questionnaire.
DOMAINS = {
    "gender": r"^(male|female)\z",
    "age": r"^A[0-5]\z",
    "height": r"^H[0-5]\z",
    "weight": r"^W[0-9]\z",
    "exercise": r"^E[0-3]\z",
}

PROFILE_COLUMNS = ["user_id", "user_name", "gender", "age", "height", "weight",
                   "exercise", "job", "style", "submitted_on", "submitted_at"]


def decode_list(c):
    """The quoted strings of a list text, in order; null when the text is not a list."""
    return F.when(c.rlike(LIST_TEXT), F.regexp_extract_all(c, F.lit(QUOTED), 1))


def decode_submissions(forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into decoded rows and quarantined rows with a reason."""
    job, style = decode_list(F.col("job")), decode_list(F.col("style"))
    reason = (F.when(job.isNull() & style.isNull(), F.lit("job and style do not decode"))
              .when(job.isNull(), F.lit("job does not decode"))
              .when(style.isNull(), F.lit("style does not decode")))
    tagged = forms.withColumn("_reason", reason)
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    good = tagged.where(F.col("_reason").isNull()).select(
        "user_id",
        F.nullif(trim_ws(F.col("user_name")), F.lit("")).alias("user_name"),
        *[F.when(F.col(c).rlike(p), F.col(c)).alias(c) for c, p in DOMAINS.items()],
        job.alias("job"), style.alias("style"),
        F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}\z"),
               F.try_to_date(F.col("date"), "yyyy-MM-dd"))
        .alias("submitted_on"),
        "submitted_at",
    )
    return good, bad


def latest_profiles(decoded: DataFrame) -> DataFrame:
    """One row per user: the latest submission (ties broken by the row's values)."""
    order = ["submitted_at", "user_name", "gender", "age", "height", "weight", "exercise",
             "job", "style", "submitted_on"]
    return latest_by(decoded, ["user_id"], order).select(*PROFILE_COLUMNS)


def upsert_profiles(spark: SparkSession, decoded: DataFrame, target: str) -> DataFrame:
    """Merge new submissions into the profile table at ``target``; returns the table."""
    merged = decoded.select(*PROFILE_COLUMNS)
    if table_exists(spark, target):
        merged = merged.unionByName(spark.read.parquet(target))
    result = checkpointed(latest_profiles(merged))
    result.write.mode("overwrite").parquet(target)
    return result


def ingest_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    good, bad = decode_submissions(read_table(spark, root, "profiles"))
    base = state_dir(spark, table_path(root, "profiles"), "profiles")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return upsert_profiles(spark, good, f"{base}/profile")
