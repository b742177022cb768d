"""Top-k and latest-row selection.

``top_k`` filters on ``row_number`` so Spark plans a ``WindowGroupLimit`` below
the shuffle: each map task keeps only k rows per group before exchanging data,
which keeps a hot group (a third of all rows under one key) from reaching one
task whole.  ``latest_by`` uses ``max_by`` over a struct, a partial aggregate
that needs no sort at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``keys`` group in ``order``; number them 1..k."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys`` group: the row with the greatest ``order`` tuple."""
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    ord_ = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, ord_).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in value_cols]))
