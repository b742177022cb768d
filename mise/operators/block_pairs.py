"""Every row of one table against every row of another, block by block.

For scores that almost every pair has, a join would write out all pairs before the best are
chosen.  Here both tables are dealt into blocks, each pair of blocks meets in one task as two
pandas frames, and only what the given function returns goes on.  What is shuffled grows with the
rows and the number of blocks that they meet, not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(left: DataFrame, right: DataFrame, keys: tuple[str, str], sizes: tuple[int, int],
                score: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``score(left rows, right rows)`` of all pairs of blocks.

    Blocks hold about ``sizes`` rows, dealt by the hash of ``keys``.  Both tables are read twice,
    so they should be materialised.
    """
    parts = [max(1, -(-rows.count() // size)) for rows, size in zip((left, right), sizes)]
    pair = ["left_block", "right_block"]

    def dealt(side: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        rows, own, other = (left, right)[side], pair[side], pair[1 - side]
        return rows.withColumn(own, F.pmod(F.xxhash64(keys[side]), F.lit(parts[side]))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(parts[1 - side] - 1)).cast("array<bigint>")))

    def met(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or known.empty:
            return pd.DataFrame({field.split()[0]: [] for field in schema.split(", ")})
        return score(asked.drop(columns=pair), known.drop(columns=pair))

    return dealt(0).groupBy(*pair).cogroup(dealt(1).groupBy(*pair)).applyInPandas(met, schema)
