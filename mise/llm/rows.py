"""Ids that tell the rows of a table apart, for steps that remove some of them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mise.operators.indexing import dense_positions
from mise.sources.store import checkpointed

BROADCAST_IDS = 4_000_000  # 32 MB of ids; more are joined by a shuffle


def without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame], missing_first: bool = False) -> DataFrame:
    """``docs`` without the rows whose ids ``rejected`` returns, as one column, for a table of
    doc_id and text.

    That table has ids of its own when some rows of ``docs`` share an id or have none, so each
    row is judged by its own text.  The new ids keep the order of the old ones; rows without one
    come last, or first with ``missing_first``.  The rejected ids are broadcast while they are
    few, so that no text is shuffled.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null")
    order = F.asc_nulls_first("doc_id") if missing_first else F.asc_nulls_last("doc_id")
    own = docs.withColumn("_row", F.col("doc_id")) if unclear.isEmpty() else dense_positions(docs, [order], "_row")
    dropped = checkpointed(rejected(own.select(F.col("_row").alias("doc_id"), "text")).toDF("_row"))
    few = dropped.count() <= BROADCAST_IDS
    return own.join(F.broadcast(dropped) if few else dropped, "_row", "left_anti").select(*docs.columns)
