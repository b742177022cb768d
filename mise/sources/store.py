"""Small helpers for tables the jobs write and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(conf).exists(p)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists.  Tables that are written partition by partition carry no
    ``_SUCCESS`` marker at their top."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used before overwriting a table the plan also reads, and to keep long
    iterative plans short; the checkpoint survives the loss of executors.
    """
    from mise.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
