"""Near-duplicate documents: MinHash bands propose pairs, a sequential Bayesian test
drops the hopeless ones, and full shingle sets confirm the rest.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity
of 0.75 or more; linked documents form groups and the smallest id of each group stays.

1. Documents with equal sets become one class, so copies are compared once.
2. A signature of 240 minimum hashes is cut into 40 bands of 6.  Classes that agree on a
   band are candidates (at similarity 0.75 all bands miss with probability 0.0004).
3. Candidates' signatures are compared 24 hashes at a time.  A pair is dropped once the
   posterior probability of a similarity of 0.75 or more, under a uniform prior, falls
   below ``MISS``.
4. Survivors are confirmed on their full sets.

Only membership of a group matters, so a band's classes are first compared with the
smallest id among them.  Where several groups still share a band, all others are then compared
with typical classes of its largest group, which joins nearly all that belong together.  Both steps
list a number of pairs in proportion to the classes.  A last pass looks for every link between
the groups that are left; pairs within a group are never listed.

Null, empty and blank texts have no shingles and are linked with nothing.  Rows that share
an id count as one document.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.llm.blocks import mix, text_blocks, utf8
from mise.llm.components import components
from mise.llm.rows import without
from mise.llm.shingles import shingle_sets
from mise.sources.store import checkpointed

SIMILARITY = 75  # per cent
BANDS, BAND_HASHES, STEP, MISS = 40, 6, 24, 1e-6
HASHES = BANDS * BAND_HASHES
TYPICAL = 8  # classes that stand for a group when others are compared with it
BROADCAST_IDS = 4_000_000  # 32 MB of ids; more are joined by a shuffle

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                     ("bands", pa.list_(pa.int64()))])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of 240 hash functions over a set (upper 32 bits)."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        part = shingles[start:start + 512]
        np.minimum(least, (_SEEDS[:, None] * part[None, :]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One integer per band, from its hashes and its number."""
    parts = signatures.reshape(-1, BANDS, BAND_HASHES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(BAND_HASHES):
        keys = mix(keys * np.uint64(0x5851F42D4C957F2D) + parts[:, :, k])
    return keys.view(np.int64)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        sets = shingle_sets(*utf8(texts))
        signed = np.stack([signature(s) for s in sets])
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
            pa.array(list(_band_keys(signed)), pa.list_(pa.int64()))], schema=_SIGNED)


def least_matches() -> list[int]:
    """Matching hashes that a pair needs after each step to stay in the race.

    After m matches in n hashes the similarity has a Beta(m + 1, n - m + 1) posterior;
    its upper tail at t equals P(Binomial(n + 1, t) <= m).
    """
    t, needed = SIMILARITY / 100, []
    for n in range(STEP, HASHES + 1, STEP):
        tail = np.cumsum([comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        needed.append(int(np.searchsorted(tail, MISS)))
    return needed


def _may_link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    needed = least_matches()
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES)
                       for c in ("signature_a", "signature_b"))
        alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * STEP, (k + 1) * STEP)
            matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        sets = shingle_sets(*utf8(texts))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([signature(s).tobytes() for s in sets], pa.binary()),
             pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "signature", "shingles"])


def profiles(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Signature and full shingle set of the documents in ``ids``, the only ones whose
    texts are read a second time."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return checkpointed(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
                        .mapInArrow(_profiles, "doc_id long, signature binary, shingles binary")
                        .dropDuplicates(["doc_id"]))


def _with_both(pairs: DataFrame, table: DataFrame, column: str, name: str) -> DataFrame:
    """``pairs`` (a, b) with ``column`` of both documents, as ``name``_a and ``name``_b."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{name}_{side}")), side)
    return pairs


def confirmed_links(pairs: DataFrame, profiled: DataFrame) -> DataFrame:
    """The candidate ``pairs`` (a, b) that are linked."""
    likely = (_with_both(pairs, profiled, "signature", "signature")
              .mapInArrow(_may_link, "a long, b long"))
    return checkpointed(_with_both(likely, profiled, "shingles", "set")
                        .mapInArrow(_linked, "a long, b long"))


def _shared_bands(classes: DataFrame) -> DataFrame:
    """Each class in each band that it shares with another, and the band's smallest id."""
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    return checkpointed(banded.join(hubs.where("hub <> last").drop("last"), "band"))


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column("shingles")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"),
                                          pa.array(lists, pa.list_(pa.int64()))],
                                         names=["doc_id", "component", "shingles"])


def _mixed_bands(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(band, doc_id, component): the classes in the bands that several groups share."""
    placed = shared.join(groups, shared["doc_id"] == groups["node"], "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("band"))
    return checkpointed(placed.join(mixed, "band", "left_semi"))


def _pairs_with_largest(mixed: DataFrame) -> DataFrame:
    """Each class of a band outside the band's largest group, with ``TYPICAL`` classes of that
    group, the ones that meet the most others in their bands."""
    met = mixed.join(mixed.groupBy("band").agg(F.count(F.lit(1)).alias("met")), "band")
    members = checkpointed(met.groupBy("component", "doc_id").agg(F.sum("met").alias("met")))
    typical = (members.groupBy("component", F.pmod(F.xxhash64("doc_id"), F.lit(TYPICAL)))
               .agg(F.max(F.struct("met", "doc_id"))["doc_id"].alias("typical"))
               .select(F.col("component").alias("largest"), "typical"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    largest = (mixed.join(sizes, "component").groupBy("band")
               .agg(F.max(F.struct("size", "component"))["component"].alias("largest")))
    return (mixed.join(largest, "band").where("component <> largest").select("doc_id", "largest").distinct()
            .join(typical, "largest").select(F.col("typical").alias("a"), F.col("doc_id").alias("b")))


def _pairs_between_groups(mixed: DataFrame, profiled: DataFrame) -> DataFrame:
    """Pairs in different groups that may be linked, among the classes of ``mixed`` bands.

    Each class lists its shingles from the rarest to the most common.  Linked classes
    share one among their first quarter, early enough that what follows in both lists can
    still make up the overlap they need.  Heavily edited copies of one popular text, which
    share only its common shingles, are therefore never paired.
    """
    members = mixed.select("doc_id", "component").distinct()
    listed = checkpointed(members.join(profiled, "doc_id").select("doc_id", "component", "shingles")
                          .mapInArrow(_listed, "doc_id long, component long, shingles array<long>"))
    rows = listed.select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("holders", "shingle"))
    early = checkpointed(rows.join(counts, "shingle").withColumn("place", place)
                         .where(f"holders > 1 and 100 * (n - place + 1) >= {SIMILARITY} * n").drop("holders"))
    left, right = (early.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "component", "n", "place")])
                   for s in "ab")
    return (left.join(right, "shingle").where(
        f"""component_a < component_b and 100 * least(n_a, n_b) >= {SIMILARITY} * greatest(n_a, n_b)
            and {100 + SIMILARITY} * (least(n_a - place_a, n_b - place_b) + 1) >= {SIMILARITY} * (n_a + n_b)""")
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct())


def near_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (the group's smallest id) and kept for each row."""
    signed = checkpointed(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, set_id binary, bands array<long>"))
    heads = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("head"))
    classes = signed.join(heads.withColumnRenamed("set_id", "_set"),
                          (F.col("doc_id") == F.col("head")) & (F.col("set_id") == F.col("_set")), "left_semi")
    shared = _shared_bands(classes)
    profiled = profiles(docs, shared.select("doc_id").distinct())

    links = confirmed_links(shared.where("hub <> doc_id").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
                            .distinct(), profiled)
    groups = components(links)
    for pairs in (_pairs_with_largest, lambda mixed: _pairs_between_groups(mixed, profiled)):
        more = confirmed_links(pairs(_mixed_bands(shared, groups)), profiled)
        if not more.isEmpty():
            groups = components(groups.toDF("a", "b").unionByName(more))

    placed = (heads.join(groups, heads["head"] == groups["node"], "left")
              .select("set_id", F.coalesce("component", "head").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_id").join(placed, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates.  Rows that share an id or
    have none are documents of their own."""
    return without(docs, lambda rows: near_groups(rows).where(~F.col("kept")).select("doc_id"))


def near_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate texts over the ``documents`` table; the smallest id stays."""
    return near_groups(spark.read.parquet(f"{root}/documents.parquet"))
