"""Session and shared-folder helpers.

Jobs never pick a machine-local scratch folder on a cluster: every folder a job
writes (tables, models, stream checkpoints) lives under the shared folder named by
``spark.checkpoint.dir`` or, when set, ``spark.mise.warehouse``.  Only a local-mode
session without either setting (a laptop or a test run) gets a fresh temporary
folder, which is then recorded in the session so later calls agree.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mise.sources.store import table_exists

WAREHOUSE_KEY = "spark.mise.warehouse"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "mise", cores: str = "*", partitions: int = 8,
                  memory: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if memory:
        builder = builder.config("spark.driver.memory", memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints.

    Reads ``spark.mise.warehouse``, then ``spark.checkpoint.dir``.  If neither is
    set and the session is local, a new temporary folder is made and recorded as
    the checkpoint folder; on a cluster the setting is required.
    """
    conf = spark.conf
    base = conf.get(WAREHOUSE_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            base = jdir.get()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} (or {WAREHOUSE_KEY}) to a shared folder")
        base = tempfile.mkdtemp(prefix="mise-")
        conf.set(WAREHOUSE_KEY, base)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared folder."""
    return os.path.join(shared_dir(spark), "mise", *parts)


def _home(path: str) -> str:
    """A folder name that is readable and differs for every input path."""
    clean = path.rstrip("/")
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(clean))
    return f"{name}-{hashlib.sha1(clean.encode()).hexdigest()[:10]}"


def output_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """The folder of a job's output, written anew by each run, for the tables under ``root``."""
    return job_dir(spark, _home(root), *parts)


def state_dir(spark: SparkSession, source: str, *parts: str) -> str:
    """The folder of a job that goes on from where it stopped, such as a stream or a history.

    ``source`` is the path of the one table that the job's progress counts.  Files added to it
    keep the folder.  If a file read earlier was replaced or removed, what was derived from it no
    longer holds, and a new folder starts empty.  Other tables don't matter.  The files seen so
    far are a table beside the outputs, compared with the present ones on the executors.
    """
    home = job_dir(spark, _home(source))
    keys = ["path", "length", "modified"]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source.rstrip("/"))
             .select("path", "length", F.unix_micros("modificationTime").alias("modified")))
    seen_path, version, fresh = f"{home}/inputs", 0, files
    if table_exists(spark, seen_path):
        seen = spark.read.parquet(seen_path)
        version = seen.agg(F.max("version")).first()[0] or 0
        known = seen.where(F.col("version") == version)
        if known.join(files, keys, "left_anti").isEmpty():
            fresh = files.join(known, keys, "left_anti")
        else:
            version += 1
    if not fresh.isEmpty():
        fresh.select(F.lit(version).alias("version"), *keys).write.mode("append").parquet(seen_path)
    return os.path.join(home, str(version), *parts)
