"""Exact de-duplication against a catalogue of known texts.

The catalogue holds every distinct text digest seen so far in minimal perfect hash
tables: a table's slot number is computed from the digest, and the slot holds the full
32-byte digest, the id of the row that stays (the largest) and the group's size.  A
lookup reads one slot and compares all digest bytes, so a text that the catalogue lacks
is never taken for a known one; such texts are grouped among themselves and then added.

``register`` keeps a catalogue in a shared folder, from one delivery of documents to the
next: only the new rows are read and looked up.  A table whose texts are all known gets new
winners and sizes in place; only one that gains texts gets a new hash.  ``exact_groups`` does
the same within one table: ids rise with arrival, so the later half of the rows is looked up
in a catalogue of the earlier half.

Both sides of a lookup are reduced to distinct digests before they are shuffled, and the
number of tables follows the number of texts, so a text that fills a third of the corpus
costs no more than any other and each task holds a few thousand digests.

Null and empty texts are one group.  A row without an id never wins over one that has an id.  An empty table gives an
empty result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.blocks import mix
from mise.llm.rows import without
from mise.sources.store import checkpointed, table_exists

KEYS_PER_TABLE = 4096
KEYS_PER_GROUP = 4
NO_ID = -(1 << 63)

CATALOGUE = ("bucket long, tables long, displacements binary, digests binary, keep_ids array<long>, "
             "sizes array<long>")
GROUPS = "digest binary, keep_id long, group_size long"


def _halves(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = np.ascontiguousarray(digests).view("<u8")
    return words[:, 0], words[:, 1]


def _slot(low: np.ndarray, displacement: np.ndarray, n: int) -> np.ndarray:
    return (mix(low + displacement.astype(np.uint64)) % np.uint64(n)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements of a minimal perfect hash over distinct digests (rows of 32 bytes),
    and the slot of each digest.

    Digests fall into small groups.  The largest group goes first; its displacement is
    the first that sends all its digests to free slots.  Groups of one take the slots
    left over and store them as negative numbers.
    """
    n = len(digests)
    groups = max(1, n // KEYS_PER_GROUP)
    high, low = _halves(digests)
    group = (high % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    sizes = np.bincount(group, minlength=groups)
    first = np.concatenate([[0], np.cumsum(sizes)])
    displacements = np.zeros(groups, np.int64)
    slots = np.full(n, -1, np.int64)
    free = np.ones(n, bool)
    by_size = np.argsort(-sizes, kind="stable")
    for g in by_size[sizes[by_size] > 1]:
        members = order[first[g]:first[g + 1]]
        for start in range(0, 1 << 40, 64):
            tries = np.arange(start, start + 64)
            places = _slot(low[members][None, :], tries[:, None], n)
            ranked = np.sort(places, axis=1)
            good = free[places].all(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if good.any():
                chosen = int(good.argmax())
                displacements[g] = tries[chosen]
                slots[members] = places[chosen]
                free[places[chosen]] = False
                break
    alone = by_size[sizes[by_size] == 1]
    rest = np.flatnonzero(free)[:len(alone)]
    slots[order[first[alone]]] = rest
    displacements[alone] = -rest - 1
    return displacements, slots


def find_slots(displacements: np.ndarray, digests: np.ndarray, n: int) -> np.ndarray:
    """The only slot that can hold each digest."""
    high, low = _halves(digests)
    d = displacements[(high % np.uint64(len(displacements))).astype(np.int64)]
    return np.where(d < 0, -d - 1, _slot(low, np.maximum(d, 0), n))


def _as_rows(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)


def _table(like: pd.Series, digests: np.ndarray, keep_ids: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
    """A hash table over distinct digests, as one row of the catalogue."""
    displacements, slots = perfect_hash(digests)
    at = np.argsort(slots)
    return pd.DataFrame({
        "bucket": [like["bucket"]], "tables": [like["tables"]], "displacements": [displacements.tobytes()],
        "digests": [digests[at].tobytes()], "keep_ids": [keep_ids[at]], "sizes": [sizes[at]]})


def _find(table: pd.Series, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each digest, and whether the slot holds that very digest."""
    held = np.frombuffer(table["digests"], np.uint8).reshape(-1, 32)
    slots = find_slots(np.frombuffer(table["displacements"], np.int64), digests, len(held))
    return slots, (held[slots] == digests).all(axis=1)


def _extend_table(rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
    """A table with new groups: known texts change their slot, others are added."""
    if rows.empty:
        return table
    digests, keep_ids, sizes = _as_rows(rows["digest"]), rows["keep_id"].to_numpy(), rows["group_size"].to_numpy()
    if table.empty:
        return _table(rows.iloc[0], digests, keep_ids, sizes)
    old = table.iloc[0]
    slots, known = _find(old, digests)
    old_ids, old_sizes = np.array(old["keep_ids"]), np.array(old["sizes"])
    old_ids[slots[known]] = np.maximum(old_ids[slots[known]], keep_ids[known])
    old_sizes[slots[known]] += sizes[known]
    if known.all():
        return table.assign(keep_ids=[old_ids], sizes=[old_sizes])
    held = np.frombuffer(old["digests"], np.uint8).reshape(-1, 32)
    return _table(old, np.concatenate([held, digests[~known]]), np.concatenate([old_ids, keep_ids[~known]]),
                  np.concatenate([old_sizes, sizes[~known]]))


def _look_up(rows: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
    out = rows[["digest", "keep_id", "group_size"]].assign(known=False)
    if len(rows) and len(table):
        row = table.iloc[0]
        slots, known = _find(row, _as_rows(rows["digest"]))
        out["known"] = known
        out["keep_id"] = np.where(known, np.asarray(row["keep_ids"])[slots], out["keep_id"])
        out["group_size"] = np.where(known, np.asarray(row["sizes"])[slots], out["group_size"])
    return out


def _unpack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            yield pd.DataFrame({"digest": [row.digests[k:k + 32] for k in range(0, len(row.digests), 32)],
                                "keep_id": row.keep_ids, "group_size": row.sizes})


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest) of each row, stored once so that texts are read only once."""
    return checkpointed(docs.select(
        "doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")))


def _distinct(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))


def _dealt(groups: DataFrame, tables: int) -> DataFrame:
    """Groups with the number of their table."""
    return groups.withColumns({"bucket": F.pmod(F.xxhash64("digest"), F.lit(tables)),
                               "tables": F.lit(tables).cast("long")})


def empty_catalogue(spark: SparkSession) -> DataFrame:
    """A catalogue without texts."""
    return spark.createDataFrame([], CATALOGUE)


def extend(catalogue: DataFrame, digests: DataFrame) -> DataFrame:
    """``catalogue`` with the rows of ``digests`` (doc_id, digest): each text is looked up, a
    known one gets a larger group and perhaps a new winner, an unknown one is added.

    Once the tables would hold over twice the usual number of texts, they are dealt anew.
    """
    held = catalogue.agg(F.max("tables"), F.sum(F.size("keep_ids"))).first()
    tables, wanted = held[0] or 0, ((held[1] or 0) + digests.count()) // KEYS_PER_TABLE + 1
    if wanted > 2 * tables:
        if tables:
            catalogue = _merged(_dealt(catalogue.mapInPandas(_unpack, GROUPS), wanted),
                                empty_catalogue(catalogue.sparkSession))
        tables = wanted
    return _merged(_dealt(_distinct(digests), tables), catalogue)


def _merged(groups: DataFrame, catalogue: DataFrame) -> DataFrame:
    return groups.groupBy("bucket").cogroup(catalogue.groupBy("bucket")).applyInPandas(_extend_table, CATALOGUE)


def look_up(digests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each row's group: ``digests`` with ``keep_id``, ``group_size`` and ``known``.

    A known text has the kept row and size that the catalogue holds.  An unknown text is
    grouped with its equals in ``digests``.
    """
    tables = catalogue.agg(F.max("tables")).first()[0] or 1
    found = (_dealt(_distinct(digests), tables).groupBy("bucket").cogroup(catalogue.groupBy("bucket"))
             .applyInPandas(_look_up, f"{GROUPS}, known boolean"))
    return digests.join(found.withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID))), "digest")


def stored_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The newest catalogue under ``folder``; one without texts if there is none."""
    if not table_exists(spark, f"{folder}/deliveries"):
        return empty_catalogue(spark)
    newest = spark.read.parquet(f"{folder}/deliveries").agg(F.max_by("name", "number")).first()[0]
    return spark.read.parquet(f"{folder}/{newest}")


def register(docs: DataFrame, folder: str, delivery: str) -> DataFrame:
    """Add a delivery of documents to the catalogue under the shared ``folder``, and return the
    new catalogue.

    Documents of earlier deliveries are not read again.  A delivery counts once, however often
    it is registered; one that broke off leaves the catalogue as it was.  Deliveries are
    registered one after the other.
    """
    spark = docs.sparkSession
    number, known = 0, stored_catalogue(spark, folder)
    if table_exists(spark, f"{folder}/deliveries"):
        earlier = spark.read.parquet(f"{folder}/deliveries")
        if not earlier.where(F.col("delivery") == delivery).isEmpty():
            return known
        number = earlier.agg(F.max("number")).first()[0] + 1
    name = uuid.uuid4().hex
    extend(known, text_digests(docs)).write.parquet(f"{folder}/{name}")
    (spark.createDataFrame([(number, name, delivery)], "number long, name string, delivery string").coalesce(1)
     .write.mode("append").parquet(f"{folder}/deliveries"))
    return spark.read.parquet(f"{folder}/{name}")


def exact_groups(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row.

    With a ``catalogue`` that has the documents, rows are only looked up.  Without one, the rows
    with smaller ids are made a catalogue and the others are looked up in it and added.
    """
    digests = text_digests(docs)
    if catalogue is None:
        middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
        early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
        history = checkpointed(extend(empty_catalogue(docs.sparkSession), digests.where(early)))
        catalogue = checkpointed(extend(history, digests.where(~early)))
    return look_up(digests, catalogue).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each distinct text: the one with the largest id, and any one of
    several rows that share that id or have none."""
    return without(docs, lambda rows: exact_groups(rows).where(~F.col("kept")).select("doc_id"), missing_first=True)


def exact_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts over the ``documents`` table; the largest id stays."""
    return exact_groups(spark.read.parquet(f"{root}/documents.parquet"))
