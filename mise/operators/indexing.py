"""Dense 0-based positions in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by the order (a distributed sort that
splits even a hot leading key across tasks), tagged with
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33 bits), materialised with a checkpoint so the tags are stable, and
offset by the sizes of the preceding partitions: one small table with a row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mise.sources.store import checkpointed

_LOW_BITS = (1 << 33) - 1


def dense_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name`` = 0-based position of each row in ``order`` (a total order)."""
    tagged = checkpointed(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_pos")))
            .drop("_mid", "_part", "_pos", "_offset"))
