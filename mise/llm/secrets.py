"""Secrets in texts, scanned once per distinct text and rule.

A text's SHA-256 digest is its address.  A ledger stores the findings of each address by
version of each rule; a run scans one document of each address, only by the rules whose
findings the ledger lacks, appends what it finds, and joins the findings back to every document
that holds the text.  A changed rule has a new version: all texts are scanned again by that rule
alone.

Everything is built-in column functions.  Null texts count as empty; an empty text has no
spans.  Rows that share an id get the findings of their own text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mise.llm.spans import FOUND, Rule, find_spans, listed
from mise.session import output_dir
from mise.sources.store import checkpointed, table_exists

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?"""
              r"""([A-Za-z0-9+/_.=-]++)""")


def _any(match: Column) -> Column:
    return F.lit(True)


RULES = [
    Rule("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}+", _any),
    Rule("hex", r"[0-9a-f]{24,}+", _any),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----", _any),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}+", _any),
]
BASE = ["assign", "access", "hex"]
BROADCAST_IDS = 2_000_000  # 32 MB of row keys; more are joined by a shuffle
ROW = ["_row", "_check"]  # two hashes that tell rows apart


def column_of(rule: Rule) -> str:
    """The ledger's column for a rule, named by its pattern, test and context words."""
    test = rule.valid(F.col("match"))
    return f"{rule.kind}_{hashlib.sha256(f'{rule.pattern} {test} {rule.context}'.encode()).hexdigest()[:16]}"


def _row_keys() -> list[Column]:
    return [F.xxhash64("doc_id", "address").alias(ROW[0]), F.xxhash64("address", "doc_id").alias(ROW[1])]


def _rows_with(docs: DataFrame, wanted: DataFrame, others: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is in ``wanted``; ``others`` has the remaining ones.
    The shorter list is broadcast while it is small, so that no text is shuffled."""
    if others.count() <= BROADCAST_IDS:
        return docs.join(F.broadcast(others), ROW, "left_anti")
    if wanted.count() <= BROADCAST_IDS:
        return docs.join(F.broadcast(wanted), ROW, "left_semi")
    return docs.join(wanted, ROW, "left_semi")


def scan(docs: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """doc_id and one array of spans per rule, for every row of ``docs``.

    ``ledger`` is the folder of the ledger, which grows by what was scanned.
    """
    spark, columns = docs.sparkSession, {r.kind: column_of(r) for r in rules}
    schema = ", ".join(["address binary", *[f"`{c}` {FOUND}" for c in columns.values()]])
    if not table_exists(spark, ledger):
        spark.createDataFrame([], schema).write.mode("append").parquet(ledger)

    def findings() -> DataFrame:
        return (spark.read.schema(schema).parquet(ledger).groupBy("address")
                .agg(*[F.first(c, ignorenulls=True).alias(kind) for kind, c in columns.items()]))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("address", F.unhex(F.sha2("text", 256)))
    rows = checkpointed(texts.select("doc_id", "address"))
    lacking = F.concat_ws(",", *[F.when(F.col(kind).isNull(), kind) for kind in columns])
    unseen = checkpointed(rows.groupBy("address").agg(F.min("doc_id").alias("doc_id"))
                          .join(findings(), "address", "left").select(*_row_keys(), lacking.alias("rules")).where("rules <> ''"))
    # One pass for new texts, and one for known texts that some rules have not seen.
    for group in unseen.select("rules").distinct().collect():
        wanted = unseen.where(F.col("rules") == group["rules"]).select(*ROW)
        others = rows.select(*_row_keys()).distinct().join(wanted, ROW, "left_anti")
        due = [r for r in rules if r.kind in group["rules"].split(",")]
        chosen = _rows_with(texts.select("address", "text", *_row_keys()), wanted, others)
        found = find_spans(chosen.select("address", "text"), due)
        found.select("address", *[F.col(r.kind).alias(columns[r.kind]) for r in due]).write.mode("append").parquet(ledger)
    return rows.join(findings(), "address").drop("address")


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the ``documents`` table, by way of its ledger in the shared folder."""
    found = scan(spark.read.parquet(f"{root}/documents.parquet"), output_dir(spark, root, "secret_findings"))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in BASE],
                        F.sha2(listed(BASE, by_start=True), 256).alias("base_sha256"),
                        listed([r.kind for r in RULES], by_start=True).alias("spans"))
